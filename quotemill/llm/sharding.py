"""Size-balanced sharding, using fixed virtual slots and a versioned slot-to-shard map.

A document's slot never changes, so rebalancing updates the map and moves only the reassigned slots. Documents are
processed entirely in Spark SQL; only one total per slot is collected to the driver.
"""

import json
from collections import Counter
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import aggregate, assign, quote
from quotemill.llm.corpus import DOC_KEY_SQL
from quotemill.llm.sharing import materialize
from quotemill.operators.joins import broadcast_if_small
from quotemill.sources.files import Location

SIZE_SQL = "coalesce(octet_length(text), 0) + 1L"

# Each shard's rows are numbered in this many independent sub-partitions, so that no task has to sort a whole shard.
LANES = 1024


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard map. ``owners`` gives each virtual slot's shard.

    Identical texts hash to the same slot, unless their hash is in ``scattered``, in which case they are salted by id.
    """

    version: int
    shards: int
    owners: list[int]
    scattered: list[int]

    def slot_sql(self) -> str:
        is_salted = (
            f"text_hash IN ({', '.join(f'{value}L' for value in self.scattered)})"
            if self.scattered
            else "false"
        )
        return f"int(pmod(if({is_salted}, xxhash64(text_hash, doc_key), text_hash), {len(self.owners)}))"


def load_map(
    spark: SparkSession, path: str, version: int | None = None
) -> ShardMap | None:
    """Load a version of the shard map (the latest by default), or return None if it does not exist."""
    map_file = Location(spark, path).last_match(
        "map-*.json" if version is None else _file_name(version)
    )
    return map_file and ShardMap(**json.loads(map_file.read_text()))


def rebalance(
    docs: DataFrame,
    path: str,
    num_shards: int,
    num_slots: int = 4096,
    tolerance: float = 0.01,
) -> ShardMap:
    """Rebalance the latest map in ``path`` using slot sizes computed from ``docs``, and save it as the next version.

    Slots move off a shard only if it exceeds the target size by more than ``tolerance`` or no longer exists.
    ``num_slots`` applies only to the first version. Identical texts are co-located, unless large groups of them cause
    skew, in which case those groups are salted. Null and empty texts both count as one byte.
    """
    current = load_map(docs.sparkSession, path) or ShardMap(
        0, num_shards, [-1] * num_slots, []
    )
    if not 0 < num_shards <= len(current.owners) or tolerance <= 0:
        raise ValueError(
            "there must be between one shard and one per slot, and a positive tolerance"
        )
    doc_sizes = docs.selectExpr(*DOC_KEY_SQL, f"{SIZE_SQL} AS size")
    draft = replace(current, version=current.version + 1, shards=num_shards)
    new_map, loads = _reassign_slots(
        draft, _compute_slot_bytes(doc_sizes, draft), tolerance
    )
    target_bytes = sum(loads) / num_shards
    if max(loads) > target_bytes * (1 + tolerance):
        draft = replace(
            draft,
            scattered=sorted(
                {
                    *draft.scattered,
                    *_find_skewed_text_hashes(doc_sizes, target_bytes * tolerance),
                }
            ),
        )
        salted_map, salted_loads = _reassign_slots(
            draft, _compute_slot_bytes(doc_sizes, draft), tolerance
        )
        new_map = salted_map if max(salted_loads) < max(loads) else new_map
    Location(docs.sparkSession, path).child(_file_name(new_map.version)).create_text(
        json.dumps(asdict(new_map))
    )
    return new_map


def assign_shards(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add each document's ``size``, ``virtual_slot``, ``shard``, and contiguous zero-based ``position`` in the shard.

    Positions are ordered by a hash of the id and text, so they are pseudorandom and independent of partitioning.
    Duplicate rows get consecutive positions, and a null id is handled like any other.
    """
    sharded = docs.selectExpr(*DOC_KEY_SQL, f"{SIZE_SQL} AS size", "struct(*) AS row")
    sharded = assign(
        sharded,
        {"virtual_slot": shard_map.slot_sql(), "draw": "xxhash64(doc_key, text_hash)"},
    )
    owners = f"from_json('{json.dumps(shard_map.owners)}', 'ARRAY<INT>')"
    sharded = assign(
        sharded,
        {
            "shard": f"coalesce({owners}[virtual_slot], 0)",
            "lane": f"draw & {LANES - 1}",
        },
    )

    row_counts = aggregate(sharded, ["shard", "lane"], {"rows": "count(*)"})
    offsets = row_counts.selectExpr(
        "shard",
        "lane",
        "sum(rows) OVER (PARTITION BY shard ORDER BY lane) - rows AS start",
    )
    position = "start + row_number() OVER (PARTITION BY shard, lane ORDER BY draw, doc_key) - 1"
    with_offsets = sharded.join(
        broadcast_if_small(materialize(offsets, "lanes")), ["shard", "lane"], "left"
    )
    added_columns = ["size", "virtual_slot", "shard", "position"]
    input_columns = [
        f"row.{quote(name)}"
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return assign(with_offsets, {"position": position}).selectExpr(
        *input_columns, *added_columns
    )


def write_shards(docs: DataFrame, shard_map: ShardMap, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new ``path``. Multiple tasks write to each partition."""
    assign_shards(docs, shard_map).write.partitionBy("shard").parquet(path)


def _file_name(version: int) -> str:
    return f"map-{version:010d}.json"


def _compute_slot_bytes(doc_sizes: DataFrame, shard_map: ShardMap) -> list[int]:
    totals = dict(
        aggregate(
            assign(doc_sizes, {"slot": shard_map.slot_sql()}),
            ["slot"],
            {"size": "sum(size)"},
        ).collect()
    )
    return [totals.get(slot, 0) for slot in range(len(shard_map.owners))]


def _find_skewed_text_hashes(doc_sizes: DataFrame, threshold_bytes: float) -> list[int]:
    """Return the hashes of large groups of duplicate texts. At most num_shards / tolerance groups can be this large."""
    groups = aggregate(
        doc_sizes, ["text_hash"], {"size": "sum(size)", "copies": "count(*)"}
    )
    return [
        row.text_hash
        for row in groups.filter(f"copies > 1 AND size > {threshold_bytes}").collect()
    ]


def _reassign_slots(
    shard_map: ShardMap, slot_bytes: list[int], tolerance: float
) -> tuple[ShardMap, list[int]]:
    """Release slots from overloaded shards, then assign each free slot, largest first, to the least loaded shard."""
    shards = range(shard_map.shards)
    owners = list(shard_map.owners)
    target_bytes = sum(slot_bytes) / len(shards)
    loads, slot_counts = Counter(), Counter(owners)
    for owner, size in zip(owners, slot_bytes, strict=True):
        loads[owner] += size
    overloaded = {
        shard for shard in shards if loads[shard] > target_bytes * (1 + tolerance)
    }

    free_slots = []
    for slot in sorted(range(len(owners)), key=slot_bytes.__getitem__, reverse=True):
        owner = owners[slot]
        if (
            owner not in shards
            or owner in overloaded
            and 0 < slot_bytes[slot] / 2 <= loads[owner] - target_bytes
        ):
            free_slots.append(slot)
            loads[owner] -= slot_bytes[slot]
            slot_counts[owner] -= 1
    for slot in free_slots:
        # Empty slots are expected to fill evenly, so balance them by slot count.
        owners[slot] = owner = min(
            shards, key=(loads if slot_bytes[slot] else slot_counts).__getitem__
        )
        loads[owner] += slot_bytes[slot]
        slot_counts[owner] += 1
    return replace(shard_map, owners=owners), [loads[shard] for shard in shards]
