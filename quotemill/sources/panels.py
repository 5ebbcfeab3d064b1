"""Save and load panels and feature tables as plain Parquet."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from quotemill.functions.sql import assign, quote
from quotemill.sources.files import Location, escape_glob
from quotemill.timeline import DAILY, Timeline

# Matches the entries Spark creates in a Parquet output directory.
_OUTPUT_ENTRY_PATTERN = re.compile(r"part-.*\.parquet|_SUCCESS|_temporary|\..*\.crc")


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding disabled for double columns, whose values rarely repeat."""
    options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return df.write.options(**options)


def save_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path``, overwriting any saved table. Raise ValueError if the path has other content.

    The old table is moved to ``{path}.replaced-...`` only after the new one is fully written, so a failed
    job loses no data and a table can overwrite its own input files. During the swap the old table is at
    ``{path}.previous``, which ``load_table`` falls back to if the job is interrupted.
    """
    target, backup = _get_target_and_backup(df.sparkSession, path)
    if target.exists() and not _is_saved_table(target):
        raise ValueError(f"{path} holds something other than an earlier save")
    if not target.exists() and not backup.exists():
        parquet_writer(df).parquet(target.url)
        return
    staging = target.beside("draft")
    parquet_writer(df).parquet(staging.url)
    if target.exists():
        if backup.exists():
            backup.move_to(target.beside("replaced"))
        target.move_to(backup)
    staging.move_to(target)
    backup.move_to(target.beside("replaced"))


def _get_target_and_backup(spark: SparkSession, path: str) -> tuple[Location, Location]:
    target = Location(spark, path)
    return target, Location(spark, f"{target.url}.previous")


def _is_saved_table(target: Location) -> bool:
    if target.is_folder():
        return all(_OUTPUT_ENTRY_PATTERN.fullmatch(name) for name in target.names())
    return target.url.endswith(".parquet")


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved table without normalizing it, falling back to its backup if ``path`` is missing."""
    target, backup = _get_target_and_backup(spark, path)
    return spark.read.parquet(
        escape_glob(backup.url if not target.exists() and backup.exists() else path)
    )


def load_panel(spark: SparkSession, path: str, timeline: Timeline = DAILY) -> DataFrame:
    """Read a saved panel in long or wide format and apply ``normalize_panel``."""
    return normalize_panel(load_table(spark, path), timeline)


def normalize_panel(df: DataFrame, timeline: Timeline = DAILY) -> DataFrame:
    """Cast a daily panel's time column to date, failing on non-midnight timestamps. Intraday panels are unchanged."""
    timeline.require_columns(df)
    if not timeline.is_daily:
        return df
    time_col = quote(timeline.time)
    expr = f"date({time_col})"
    if dict(df.dtypes)[timeline.time].startswith("timestamp"):
        expr = f"if({time_col} != {expr}, raise_error('a daily panel holds a time other than midnight'), {expr})"
    return assign(df, {timeline.time: expr})
