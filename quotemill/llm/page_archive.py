"""Archives web pages as WARC records, deduplicating large payloads, and indexes the resulting archives."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.sql import aggregate, assign
from quotemill.llm.sharing import workspace
from quotemill.llm.warc import read_warc, write_warc
from quotemill.operators.joins import join_with_salting

# The WARC 1.1 profile for a revisit record whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_COLUMNS = ["page_key", "digest", "size"]
_MIN_ID_SQL = f"{-(2**63)}L"


def archive_pages(pages: DataFrame, path: str, min_dedup_bytes: int = 1000) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, with the UTF-8 HTML as its payload.

    Among pages with identical payloads of at least ``min_dedup_bytes``, the highest id becomes the ``response`` and the
    rest become ``revisit`` records with no payload. Null HTML is treated as empty, a null or empty URL becomes
    ``about:blank``, and a null id sorts lowest. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    pages = pages.selectExpr(
        f"coalesce(page_id, {_MIN_ID_SQL}) AS page_key",
        "url",
        "binary(coalesce(html, '')) AS html",
    )
    pages = assign(pages, {"digest": "sha1(html)", "size": "length(html)"})
    with workspace(pages.sparkSession) as materialize:
        large_pages = materialize(
            pages.filter(f"size >= {min_dedup_bytes}").select(_PAGE_COLUMNS)
        )
        groups = aggregate(
            large_pages,
            _PAGE_COLUMNS[1:],
            {"response": "max(page_key)", "least": "min(page_key)"},
        )
        revisits = join_with_salting(
            large_pages,
            materialize(groups.filter("least < response")),
            _PAGE_COLUMNS[1:],
            _PAGE_COLUMNS[:1],
            "inner",
        )
        revisits = materialize(
            revisits.filter("page_key < response")
            .select(*_PAGE_COLUMNS, "response")
            .distinct()
        )
        records = pages.join(revisits, _PAGE_COLUMNS, "left").selectExpr(
            "if(response IS NULL, 'response', 'revisit') AS record_type",
            f"{_record_id('page_key')} AS record_id",
            f"{_record_id('response')} AS refers_to",
            f"if(response IS NULL, NULL, '{REVISIT_PROFILE}') AS profile",
            "coalesce(nullif(make_valid_utf8(url), ''), 'about:blank') AS target_uri",
            "'sha1:' || digest AS payload_digest",
            "200 AS http_status",
            "map('Content-Type', 'text/html; charset=utf-8', 'Content-Length', string(size)) AS http_headers",
            "if(response IS NULL, html, NULL) AS payload",
        )
        write_warc(records, path)


def index_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a page archive and return each page's payload size and SHA-1, record type, and the page it ``refers_to``.

    Size and digest are computed from the stored payload for responses and taken from the headers for revisits.
    """
    columns = [
        "record_type",
        "record_id",
        "refers_to",
        "target_uri",
        "payload_digest",
        "http_headers",
        "payload",
    ]
    is_response = "record_type = 'response'"
    return read_warc(
        spark, path, columns, where="record_type IN ('response', 'revisit')"
    ).selectExpr(
        f"{_page_id('record_id')} AS page_id",
        f"if({is_response}, length(payload), bigint(http_headers['content-length'])) AS payload_bytes",
        f"if({is_response}, sha1(payload), substring_index(payload_digest, ':', -1)) AS payload_digest",
        "record_type",
        f"{_page_id('refers_to')} AS refers_to",
        "target_uri AS url",
    )


def _record_id(key: str) -> str:
    return f"'<urn:quotemill:page:' || if({key} = {_MIN_ID_SQL}, 'unknown', string({key})) || '>'"


def _page_id(record_id: str) -> str:
    return f"try_cast(regexp_extract({record_id}, ':page:(-?[0-9]+)>$') AS BIGINT)"
