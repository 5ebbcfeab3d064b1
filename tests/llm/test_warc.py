import gzip
import hashlib
import io
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pytest

from quotemill.llm import queries, queries_sql
from quotemill.llm.page_archive import archive_pages, index_pages
from quotemill.llm.warc import read_warc, register, write_warc
from quotemill.llm.warc_format import RecordReader, serialize_record
from tests.llm.support import collect_sorted_tuples, sort_rows
from tests.support import assert_same_table

# Synthetic records that mimic the output of third-party WARC writers.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nWARC-IP-Address:\r\n 192.0.2.1\r\n"
    b"Content-Type: application/http\r\nContent-Length: 30\r\n\r\nHTTP/1.1 404 No\r\nX-A: b\r\n\r\nnop\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b.example/\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


@pytest.fixture
def foreign(tmp_path):
    (tmp_path / "deep [1]").mkdir()
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "deep [1]" / "whole.WARC.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    return str(tmp_path)


def test_reads_third_party_archives_in_all_compression_layouts(spark, foreign):
    records_df = read_warc(
        spark,
        foreign,
        ["record_type", "warc_ip_address", "http_status", "http_headers", "payload"],
    )
    expected = [
        ("warcinfo", None, None, None, b"info"),
        ("response", "192.0.2.1", 404, {"x-a": "b"}, b"nop"),
        ("resource", None, None, None, b""),
    ]
    assert (
        collect_sorted_tuples(records_df) == sort_rows(expected * 3)
        and records_df.rdd.getNumPartitions() > 1
    )


@pytest.mark.parametrize(
    ("condition", "kinds"),
    [
        (
            "record_type IN ('response', 'warcinfo') AND content_length > 4",
            ["response"],
        ),
        ("target_uri NOT LIKE 'http%'", ["resource"]),
        ("target_uri IS NULL", ["warcinfo"]),
    ],
)
def test_header_filters_are_pushed_down(spark, foreign, capsys, condition, kinds):
    records_df = read_warc(spark, foreign, where=condition)
    records_df.explain()
    assert "Filter " not in capsys.readouterr().out
    assert [row.record_type for row in records_df.collect()] == kinds * 3


@pytest.mark.parametrize("directly", [False, True])
def test_dataframe_is_reusable_with_different_filters(spark, foreign, directly):
    register(spark)
    records_df = (
        spark.read.format("warc").load(foreign)
        if directly
        else read_warc(spark, foreign)
    )
    responses_df = records_df.filter("record_type = 'response'")
    small_records_df = records_df.filter("content_length < 9")
    assert [
        responses_df.count(),
        records_df.count(),
        responses_df.union(small_records_df).count(),
    ] == [3, 9, 9]


def test_archives_can_be_written_and_read_from_any_thread(
    spark, foreign, tmp_path_factory
):
    output_dir = str(tmp_path_factory.mktemp("copy"))
    with ThreadPoolExecutor(1) as pool:
        pool.submit(lambda: write_warc(read_warc(spark, foreign), output_dir)).result()
    assert read_warc(spark, output_dir).count() == 9


def test_pruned_files_are_not_opened(spark, foreign, tmp_path):
    # Deliberately corrupted, so the read fails unless this file is pruned.
    (tmp_path / "damaged.warc").write_bytes(b"<html>\r\n\r\n" * 1000)
    assert (
        read_warc(
            spark, foreign, where="file NOT LIKE '%damaged.warc'", partition_bytes=100
        ).count()
        == 9
    )


@pytest.mark.parametrize("packing", ["plain", "members", "sized members", "whole"])
def test_large_file_is_split_only_at_record_boundaries(spark, tmp_path, packing):
    rng = random.Random(0)
    false_boundaries = (
        b"\r\n\r\n"
        + b"".join(THIRD_PARTY_RECORDS)
        + gzip.compress(THIRD_PARTY_RECORDS[1])
    )
    payloads = [
        rng.randbytes(rng.choice([0, 50, 3000])) + false_boundaries for _ in range(300)
    ]
    records = [
        serialize_record(
            {"WARC-Type": "resource"}, block, int(packing == "sized members")
        )
        for block in payloads
    ]
    records = (
        [gzip.compress(record, 0) for record in records]
        if packing == "members"
        else records
    )
    (tmp_path / "large.warc").write_bytes(
        gzip.compress(b"".join(records)) if packing == "whole" else b"".join(records)
    )

    result_df = read_warc(
        spark, str(tmp_path), where="record_type = 'resource'", partition_bytes=10_000
    )
    rows = result_df.selectExpr(
        "record_offset", "payload", "spark_partition_id() AS task"
    ).collect()
    assert [row.payload for row in rows] == payloads
    if packing == "whole":
        assert [row.record_offset for row in rows] == [0, *[None] * 299]
    else:
        assert [row.record_offset for row in rows] == [
            0,
            *accumulate(map(len, records[:-1])),
        ]
        assert max(Counter(row.task for row in rows).values()) < 120


def test_skipped_blocks_are_not_decompressed():
    corrupt_record = bytearray(
        serialize_record(
            {"WARC-Type": "resource"}, random.Random(0).randbytes(100_000), level=1
        )
    )
    # Deliberately corrupted, so decompressing this block would fail.
    corrupt_record[50_000:50_100] = bytes(100)
    reader = RecordReader(
        io.BufferedReader(
            io.BytesIO(
                corrupt_record + serialize_record({"WARC-Type": "response"}, b"kept", 1)
            )
        )
    )
    assert [
        reader.block() for headers in reader if headers["warc-type"] == "response"
    ] == [b"kept"]


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[1][:-9],
        gzip.compress(THIRD_PARTY_RECORDS[1])[:-20],
        b"<html>\r\n\r\n",
    ],
)
def test_rejects_corrupt_files(content):
    with pytest.raises(ValueError, match="record"):
        list(RecordReader(io.BufferedReader(io.BytesIO(content))))


@pytest.mark.parametrize("level", [0, 6])
def test_multi_file_round_trip_preserves_payloads(spark, tmp_path, level):
    payloads = [
        b"",
        b"\r\n\r\n",
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(THIRD_PARTY_RECORDS[0]),
        random.Random(0).randbytes(3_000_000),
    ]
    rows = [
        (f"http://é.example/{len(payload)}", status, payload)
        for payload in payloads
        for status in (None, 200)
    ]
    records_df = spark.createDataFrame(
        rows, "target_uri STRING, http_status INT, payload BINARY"
    )
    write_warc(records_df, str(tmp_path), level, file_bytes=500)
    (tmp_path / "lost-attempt.warc.draft").write_bytes(THIRD_PARTY_RECORDS[0])
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path)), "target_uri", "http_status", "payload"
    ) == sort_rows(rows)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.glob("*.gz")
    )


def test_deduplicates_large_identical_pages(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (1, large_html, 9),
        (9, large_html, None),
        (-4, large_html, 9),
        (-4, large_html, 9),
        (None, large_html, 9),
        (2, small_html, None),
    ]
    pages += [(3, small_html, None), (5, None, None), (6, "", None)]
    urls = [
        None,
        "",
        "http://a.example/\r\nWARC-Type: forged",
        *["http://a.example/"] * 6,
    ]
    rows = [
        (page_id, url, html, "clash") for (page_id, html, _), url in zip(pages, urls)
    ]
    archive_pages(
        spark.createDataFrame(
            rows, "page_id BIGINT, url STRING, html STRING, digest STRING"
        ),
        str(tmp_path),
    )
    payloads = [
        (page_id, (html or "").encode(), canonical_id)
        for page_id, html, canonical_id in pages
    ]
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if canonical_id else "response",
            canonical_id,
        )
        for page_id, payload, canonical_id in payloads
    ]
    assert collect_sorted_tuples(
        index_pages(spark, str(tmp_path)).drop("url")
    ) == sort_rows(expected)
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
        ).count(large_html.encode())
        == 1
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING"),
        str(tmp_path / "new"),
    )
    assert index_pages(spark, str(tmp_path / "new")).collect() == []


def test_query_matches_reference_sql(spark, data_set):
    result_df = queries.warc_round_trip(spark, data_set.folder)
    assert_same_table(result_df.toArrow(), data_set.sql(queries_sql.ARCHIVED_PAGES))


def test_digest_header_filter_does_not_read_payload(spark, tmp_path, capsys):
    rows = [
        ("<a>", "sha1:a", b"first"),
        ("<b>", "sha1:b", b"second"),
        ("<c>", None, None),
    ]
    write_warc(
        spark.createDataFrame(
            rows, "record_id STRING, payload_digest STRING, payload BINARY"
        ),
        str(tmp_path),
    )

    header_filtered_df = read_warc(
        spark, str(tmp_path), ["record_id"], where="Payload_Digest = 'sha1:b'"
    )
    header_filtered_df.explain()
    plan = capsys.readouterr().out
    assert "payload_digest#" in plan and "payload#" not in plan
    assert [row.record_id for row in header_filtered_df.collect()] == ["<b>"]

    payload_filtered_df = read_warc(
        spark, str(tmp_path), ["record_id"], where="length(`PAYLOAD`)=5"
    )
    assert [row.record_id for row in payload_filtered_df.collect()] == ["<a>"]
