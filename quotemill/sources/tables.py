"""Schemas and readers for the Parquet tables stored at ``{data_dir}/{name}.parquet``.

- ``export_files``: an archive of the download directory, with one row per file.
- ``quote_lines``: export data lines, split into cells but otherwise raw. May contain duplicates.
- ``saved_panel``: cleaned quotes before gap filling, with one row per series and day.
- ``wide_panels``: saved panels keyed by ``panel_id``, each with its own set of ``{commodity}_{field}`` columns.
- ``series_catalog``: the market and commodity of each series.
- ``quote_updates``: incremental daily quotes, including corrections. May contain duplicates.
- ``intraday_quotes``: the live feed. May contain duplicate or late-arriving rows.
- ``feature_settings``: unvalidated, user-entered settings.
- ``export_lists``: the caller-supplied exports for each series, with their list position in ``place``.
- ``quote_batches``: versions of daily quotes, each with its source batch number. May contain duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.schema import CELL_HEADERS, FIELDS
from quotemill.sources.files import escape_glob

_FIELDS_DDL = ", ".join(f"{field} DOUBLE" for field in FIELDS)
_CELLS_DDL = ", ".join(f"{cell} STRING" for cell in CELL_HEADERS)

SCHEMAS = {
    "quote_lines": f"series STRING, file_name STRING, line_no BIGINT, fetched_at TIMESTAMP_NTZ, {_CELLS_DDL}",
    "export_files": "file_path STRING, fetched_at TIMESTAMP_NTZ, file_text STRING",
    "saved_panel": f"series STRING, quote_date DATE, {_FIELDS_DDL}",
    "series_catalog": "series STRING, market STRING, commodity STRING",
    "quote_updates": f"update_id BIGINT, series STRING, quote_date DATE, received_at TIMESTAMP_NTZ, {_FIELDS_DDL}",
    "intraday_quotes": "quote_id BIGINT, series STRING, quoted_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
    "price DOUBLE, volume DOUBLE",
    "export_lists": "series STRING, place BIGINT, file_path STRING",
    "quote_batches": "delivery_id BIGINT, batch_no BIGINT, series STRING, quote_date DATE, issued_at TIMESTAMP_NTZ, "
    f"{_FIELDS_DDL}",
    "feature_settings": "setting_id BIGINT, stage STRING, fill_method STRING, window_size INT, "
    "min_samples INT, alpha DOUBLE, span DOUBLE, half_life DOUBLE, adjust BOOLEAN, ignore_nulls BOOLEAN, "
    "stat_names ARRAY<STRING>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(table_path(data_dir, name))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's files as a stream, with its declared schema."""
    # The file stream source requires a directory or glob. Braces make the path a glob, so single files work too.
    pattern = table_path(escape_glob(data_dir), "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
