import random
import zlib
from collections import Counter, defaultdict

import pytest

from quotemill.llm import queries
from quotemill.llm.sharding import assign_shards, load_map, rebalance, write_shards
from tests.llm.support import (
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_text_rows,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    return [(doc_id, generate_text(rng, rng.randint(5, 40))) for doc_id in range(4000)]


def get_shard_sizes(assigned_rows, position_col="position") -> list[int]:
    """Return each shard's size in bytes, asserting that its positions are contiguous from 0."""
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for row in assigned_rows:
        shard_sizes[row.shard] += row.size
        positions_by_shard[row.shard].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return list(shard_sizes.values())


def test_rebalance_reassigns_few_slots_and_retains_all_map_versions(
    spark, rows, tmp_path
):
    docs_df = make_documents_df(spark, rows)
    path = str(tmp_path)
    assert load_map(spark, path) is None
    versions = initial, unchanged, scaled_up, scaled_down = [
        rebalance(docs_df, path, num_shards) for num_shards in (8, 8, 9, 3)
    ]
    assert [load_map(spark, path, version) for version in (1, 2, 3, None)] == versions
    assert unchanged.owners == initial.owners
    assert (
        sum(
            old_shard != new_shard
            for old_shard, new_shard in zip(unchanged.owners, scaled_up.owners)
        )
        < len(scaled_up.owners) / 8
    )
    for shard_map in (initial, scaled_up, scaled_down):
        shard_sizes = get_shard_sizes(assign_shards(docs_df, shard_map).collect())
        assert len(shard_sizes) == shard_map.shards and max(shard_sizes) < 1.03 * min(
            shard_sizes
        )


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, rows, tmp_path):
    duplicates = [
        *((-i, "hot " * 30) for i in range(1, 2000)),
        *((9000 + i, "few") for i in range(9)),
    ]
    docs_df = make_documents_df(spark, rows + duplicates)
    assigned_rows = assign_shards(
        docs_df, rebalance(docs_df, str(tmp_path), 8)
    ).collect()
    assert max(get_shard_sizes(assigned_rows)) < 1.02 * min(
        get_shard_sizes(assigned_rows)
    )
    assert len({row.shard for row in assigned_rows if row.text == "few"}) == 1


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark, tmp_path):
    docs_df = make_documents_df(
        spark, make_edge_case_rows(), ["SHARD", "lane", "size", "start"]
    )
    shard_map = rebalance(docs_df, str(tmp_path / "map"), 4)
    write_shards(docs_df.repartition(5), shard_map, str(tmp_path / "shards"))
    assigned_df = assign_shards(docs_df, shard_map)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sum(get_shard_sizes(assigned_df.collect())) == sum(
        len((text or "").encode()) + 1 for _, text in make_edge_case_rows()
    )
    assert collect_sorted_tuples(assigned_df, "doc_id", "text", "lane") == sort_rows(
        (*row, "lane") for row in make_edge_case_rows()
    )
    assert collect_sorted_tuples(
        written_df, "text", "shard", "position"
    ) == collect_sorted_tuples(assigned_df, "text", "shard", "position")


def test_empty_input_produces_uniform_shard_map(spark, tmp_path):
    shard_map = rebalance(make_documents_df(spark, []), str(tmp_path), 4)
    assert set(Counter(shard_map.owners).values()) == {1024}
    assert assign_shards(make_documents_df(spark, []), shard_map).isEmpty()
    with pytest.raises(ValueError, match="one shard"):
        rebalance(make_documents_df(spark, []), str(tmp_path), 0)


def test_query_assigns_all_documents_to_balanced_shards(spark, data_set):
    actual = queries.sharding(spark, data_set.folder).collect()
    texts = [(doc_id, text.encode()) for doc_id, text in read_text_rows(data_set)]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    shard_sizes = get_shard_sizes(actual, "slot")
    assert len(shard_sizes) == 16 and max(shard_sizes) <= max(
        1.02 * min(shard_sizes), *(row.size for row in actual)
    )
