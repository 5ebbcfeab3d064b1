"""Near-duplicate document detection using the Jaccard similarity of word n-gram (shingle) sets.

1. Deduplicate identical shingle sets, so exact duplicates add no further work.
2. Use chosen-path search to group candidate sets into neighbourhoods (connected components).
3. Fetch the candidates' shingles and compare them exactly, in tiles (pairs of blocks). A tile emits a count and
   one link per set rather than every matching pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotemill.functions.sql import aggregate, assign, literal
from quotemill.llm import batches
from quotemill.llm.chosen_path import PathSearch, find_candidate_links, least_linked
from quotemill.llm.corpus import (
    ID_SQL,
    DOC_KEY_COLUMNS,
    DOC_KEY_SQL,
    TEXT_SQL,
    with_doc_key,
)
from quotemill.llm.sharing import Materializer, materialize, workspace
from quotemill.operators.components import connected_components
from quotemill.operators.joins import broadcast_if_small, enable_skew_split
from quotemill.session import full_parallelism

BLOCK_SHINGLES = 500_000

_DOC_KEY_STRUCT_SQL = f"struct({', '.join(DOC_KEY_COLUMNS)})"
_DOC_KEY_STRUCT_TYPE = "STRUCT<doc_key: BIGINT, text_hash: BIGINT>"
_TILE_COLUMNS = ["hood", "down", "across"]
_MATRIX_COLUMNS = 4096


def jaccard_join(
    docs: DataFrame,
    search: PathSearch = PathSearch(),
    ngram_size: int = 5,
    block_sets: int = 512,
) -> DataFrame:
    """Return each document's number of similar documents (``n_links``) and its connected component (``class_id``).

    Shingles are n-grams of ``ngram_size`` lower-cased words; a shorter text yields one shingle. Two rows are linked
    if their exact Jaccard similarity is at least ``search.threshold``. ``class_id`` is the component's minimum id.

    A null or blank text has no links and forms its own class. Duplicate rows are linked like any exact duplicates,
    and a null id is treated as the largest possible id. ``block_sets`` only affects the tile size.
    """
    return _find_duplicate_classes(docs, search, ngram_size, block_sets).selectExpr(
        "doc_id", "root.doc_key AS class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, search: PathSearch = PathSearch(), ngram_size: int = 5
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_join`` class, preserving all its columns."""
    root_keys = (
        _find_duplicate_classes(docs, search, ngram_size)
        .filter(f"root = {_DOC_KEY_STRUCT_SQL}")
        .select(DOC_KEY_COLUMNS)
    )
    return (
        with_doc_key(docs)
        .join(root_keys, DOC_KEY_COLUMNS, "left_semi")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("row.*")
    )


def shingle_sets(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets."""
    vocabulary, codes, offsets = batches.split_words(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    # Zero-pad between texts so that a short text still yields one full shingle.
    starts = offsets[:-1] + np.arange(len(texts)) * ngram_size
    padded = np.zeros(len(codes) + len(texts) * ngram_size, np.uint64)
    padded[batches.run_indices(starts, lengths)] = batches.hash_strings(vocabulary)[
        codes
    ]

    counts = np.maximum(lengths - ngram_size + 1, lengths > 0)
    hashes = batches.hash_integers(
        batches.hash_windows(padded, ngram_size)[batches.run_indices(starts, counts)]
    )
    offsets = batches.lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    duplicate_idx = np.setdiff1d(np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets)
    return np.delete(hashes, duplicate_idx), offsets - np.searchsorted(
        duplicate_idx, offsets
    )


def _find_duplicate_classes(
    docs: DataFrame, search: PathSearch, ngram_size: int, block_sets: int = 512
) -> DataFrame:
    if ngram_size < 1:
        raise ValueError("a shingle needs at least one word")
    with workspace(docs.sparkSession) as persist:
        signatures = persist(_compute_signatures(docs, search, ngram_size))
        dedup_aggs = {
            "copies": "count(*)",
            "least": f"min(struct({_DOC_KEY_STRUCT_SQL} AS first, shingle_count, sampled, sketch))",
        }
        sets = aggregate(
            signatures.filter("shingle_count > 0"), ["high", "low"], dedup_aggs
        )
        sets = persist(
            sets.selectExpr(
                "monotonically_increasing_id() AS node",
                "high",
                "low",
                "copies",
                "least.*",
            )
        )

        candidates = _assign_neighbourhoods(
            sets, connected_components(find_candidate_links(sets, search, persist))
        )
        members = persist(_with_shingles(docs, candidates, ngram_size))
        links = persist(
            _find_exact_links(members, search.threshold, block_sets, persist)
        )
        roots = connected_components(
            links.filter("root < first").selectExpr("first AS node", "root")
        )

        partials = sets.selectExpr(
            "first", "high", "low", "first AS root", "copies - 1 AS n_links"
        )
        for df in (links.drop("root"), roots.withColumnRenamed("node", "first")):
            partials = partials.unionByName(df, allowMissingColumns=True)
        merge_aggs = {
            "high": "max(high)",
            "low": "max(low)",
            "root": "min(root)",
            "n_links": "sum(n_links)",
        }
        linked_sets = aggregate(partials, ["first"], merge_aggs).filter("n_links > 0")
        joined = signatures.join(
            enable_skew_split(linked_sets), ["high", "low"], "left"
        )
        result_exprs = [
            f"coalesce(root, {_DOC_KEY_STRUCT_SQL}) AS root",
            "coalesce(n_links, 0) AS n_links",
        ]
        return materialize(
            joined.selectExpr("doc_id", *DOC_KEY_COLUMNS, *result_exprs), "classes"
        )


def _compute_signatures(
    docs: DataFrame, search: PathSearch, ngram_size: int
) -> DataFrame:
    """Compute each document's 128-bit shingle set hash, sampled tokens and sketch."""

    def compute_batch_signatures(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_bytes(input_batches, 1 << 20):
            shingles, offsets = shingle_sets(batch["text"], ngram_size)
            counts = np.diff(offsets)
            sampled = np.zeros((len(batch), search.samples), np.uint32)
            sampled[counts > 0] = search.sample_tokens(
                shingles, offsets[:-1][counts > 0]
            )
            sample_offsets = np.arange(len(batch) + 1) * search.samples
            columns = {
                "high": batches.run_sums(shingles, offsets).view(np.int64),
                "low": batches.run_sums(batches.hash_integers(shingles), offsets).view(
                    np.int64
                ),
                "shingle_count": counts,
                "sampled": batches.list_array(
                    sample_offsets, sampled.ravel().view(np.int32)
                ),
                "sketch": batches.pack(
                    batches.hash_integers(sampled.ravel()).astype(np.uint8),
                    sample_offsets,
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *DOC_KEY_COLUMNS)} | columns
            )

    bigint_fields = ", ".join(
        f"{name} BIGINT"
        for name in ("doc_id", *DOC_KEY_COLUMNS, "high", "low", "shingle_count")
    )
    return docs.selectExpr(ID_SQL, *DOC_KEY_SQL, TEXT_SQL).mapInArrow(
        compute_batch_signatures, f"{bigint_fields}, sampled ARRAY<INT>, sketch BINARY"
    )


def _assign_neighbourhoods(sets: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.selectExpr("root AS node", "root").distinct()
    members = components.union(roots).withColumnRenamed("root", "hood")
    return sets.join(members, "node").select("first.*", "hood", "copies")


def _with_shingles(
    docs: DataFrame, candidates: DataFrame, ngram_size: int
) -> DataFrame:
    def shingle_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_bytes(input_batches):
            shingles, offsets = shingle_sets(batch["text"], ngram_size)
            yield batch.drop_columns("text").append_column(
                "shingles", batches.list_array(offsets, shingles.view("i8"))
            )

    texts = (
        docs.selectExpr(*DOC_KEY_SQL, "text")
        .join(candidates, DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    schema = f"first {_DOC_KEY_STRUCT_TYPE}, hood BIGINT, copies BIGINT, shingles ARRAY<BIGINT>"
    return texts.selectExpr(
        f"{_DOC_KEY_STRUCT_SQL} AS first", "hood", "copies", TEXT_SQL
    ).mapInArrow(shingle_batches, schema)


def _find_exact_links(
    members: DataFrame, threshold: float, block_sets: int, persist: Materializer
) -> DataFrame:
    """Return rows with a set's ``first`` document, a ``root`` it is connected to, and a partial ``n_links`` count."""

    def block_count_sql(condition: str) -> str:
        total_shingles = f"sum(if({condition}, shingle_count, 0))"
        return f"greatest(ceil(count_if({condition}) / {block_sets}), ceil({total_shingles} / {BLOCK_SHINGLES}))"

    members = assign(members, {"shingle_count": "size(shingles)", "core": "false"})
    large_groups = persist(
        aggregate(members, ["hood"], {"blocks": block_count_sql("true")}).filter(
            "blocks > 1"
        )
    )
    if not large_groups.isEmpty():
        members = persist(
            _prune_large_neighbourhoods(members, large_groups, threshold, persist)
        )

    layout_aggs = {
        "rim_blocks": block_count_sql("NOT core"),
        "core_blocks": block_count_sql("core"),
        "core_copies": "sum(if(core, copies, 0))",
        "core_root": "min(if(core, first, NULL))",
    }
    with_layout = members.join(
        enable_skew_split(aggregate(members, ["hood"], layout_aggs)), "hood"
    )
    block = "if(core, rim_blocks + pmod(xxhash64(first), core_blocks), pmod(xxhash64(first), rim_blocks)) AS block"
    other_blocks = (
        "explode(sequence(0L, rim_blocks + if(core, 0, core_blocks) - 1)) AS other"
    )
    tiled = with_layout.filter("rim_blocks > 0").selectExpr(
        "hood", "first", "copies", "shingles", block, other_blocks
    )
    tiled = assign(
        tiled, {"down": "least(block, other)", "across": "greatest(block, other)"}
    )
    schema = (
        f"first {_DOC_KEY_STRUCT_TYPE}, root {_DOC_KEY_STRUCT_TYPE}, n_links BIGINT"
    )
    # Repartition explicitly, or Spark would reuse the join's partitioning and run a whole neighbourhood in one task.
    tiles = tiled.repartition(
        full_parallelism(members.sparkSession), *_TILE_COLUMNS
    ).groupBy(*_TILE_COLUMNS)
    tile_links = tiles.applyInArrow(lambda tile: _compare(tile, threshold), schema)
    return tile_links.union(
        with_layout.filter("core").selectExpr(
            "first", "core_root", "core_copies - copies"
        )
    )


def _prune_large_neighbourhoods(
    members: DataFrame, large_groups: DataFrame, threshold: float, persist: Materializer
) -> DataFrame:
    """Resolve most sets in large neighbourhoods exactly in linear time, leaving the rest for pairwise comparison.

    Jaccard distance satisfies the triangle inequality, so sets within half the maximum distance of a consensus set
    are all linked to each other and are marked as ``core``. Sets that share only boilerplate have too many unique
    shingles (``own``) to reach the threshold, and are dropped.
    """
    large_members = members.join(broadcast_if_small(large_groups), "hood")
    sample = large_members.filter("pmod(xxhash64(first), blocks) = 0").select(
        "hood", "shingles"
    )
    centres = enable_skew_split(
        sample.groupBy("hood").applyInArrow(
            _majority_shingles, "hood BIGINT, centre ARRAY<BIGINT>"
        )
    )
    diff_exprs = {"apart": "array_except(shingles, centre)", "centre": "size(centre)"}
    diffs = persist(assign(members.join(centres, "hood", "left"), diff_exprs))

    extra_shingles = diffs.selectExpr("hood", "first.*", "explode(apart) AS shingle")
    frequencies = aggregate(
        extra_shingles,
        ["hood", "shingle"],
        {"own": "count(*)"} | {name: f"max({name})" for name in DOC_KEY_COLUMNS},
    )
    unique_flags = frequencies.filter("own = 1").selectExpr(
        "hood", f"{_DOC_KEY_STRUCT_SQL} AS first", "own"
    )
    unique_flags = unique_flags.union(diffs.selectExpr("hood", "first", "0"))
    unique_counts = persist(
        aggregate(unique_flags, ["hood", "first"], {"own": "sum(own)"})
    )
    bounds = unique_counts.join(
        enable_skew_split(
            aggregate(unique_counts, ["hood"], {"least_own": "min(own)"})
        ),
        "hood",
    ).drop("hood")

    can_match = f"(shingle_count - own) / (shingle_count + least_own) >= {literal(float(threshold))}"
    near_centre = f"shingle_count - size(apart) > {literal((1 + threshold) / 2)} * (centre + size(apart)) + 1e-6"
    pruned = assign(
        diffs.join(bounds, "first").filter(can_match),
        {"core": f"apart IS NOT NULL AND {near_centre}"},
    )
    return pruned.select(members.columns)


def _majority_shingles(voters: pa.Table) -> pa.Table:
    """Return the shingles present in more than half of one block's sets, as the neighbourhood's centre.

    Any centre gives exact results, but a representative one prunes the most comparisons.
    """
    shingles, counts = np.unique(
        np.asarray(pc.list_flatten(voters["shingles"])), return_counts=True
    )
    return pa.table(
        {"hood": voters["hood"][:1], "centre": [shingles[2 * counts > len(voters)]]}
    )


def _compare(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare sets pairwise between two blocks, or within one, by multiplying binary incidence matrices."""
    block = np.asarray(tile["block"])
    copies = np.asarray(tile["copies"])
    left_rows, right_rows = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("down", "across")
    )
    sizes = np.asarray(pc.list_value_length(tile["shingles"]))
    codes = np.asarray(
        pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode().indices
    )
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(tile)), sizes)[is_shared[codes]]
    chunks, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]], _MATRIX_COLUMNS
    )

    intersection = np.zeros((len(left_rows), len(right_rows)))
    for chunk in range(chunks.max(initial=-1) + 1):
        matrix = np.zeros((len(tile), columns.max() + 1), np.float32)
        matrix[rows[chunks == chunk], columns[chunks == chunk]] = 1
        intersection += matrix[left_rows] @ matrix[right_rows].T
    left, right = np.nonzero(
        intersection / (sizes[left_rows, None] + sizes[right_rows] - intersection)
        >= threshold
    )
    left, right = left_rows[left], right_rows[right]
    is_unique_pair = (left < right) | (block[left] != block[right])
    left = left[is_unique_pair]
    right = right[is_unique_pair]

    n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    keys = tile["first"].combine_chunks()
    order = np.lexsort([np.asarray(field) for field in reversed(keys.flatten())])
    rank = np.argsort(order)
    roots = order[least_linked(len(tile), rank[left], rank[right])[rank]]
    return pa.table(
        {"first": keys, "root": keys.take(roots), "n_links": n_links.astype("i8")}
    ).filter(n_links > 0)
