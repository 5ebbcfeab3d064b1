"""Working space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import is_local
from quotemill.sources.files import Location, escape_glob

# Concurrent output writers per task. Above this limit, Spark sorts the task's remaining rows by partition value.
MAX_OPEN_WRITERS = 32

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the checkpoint directory and delete it recursively on exit."""
    temp_dir = Location(spark, scratch_path(spark, purpose))
    temp_dir.make_folder()
    try:
        yield temp_dir.url
    finally:
        temp_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet so downstream reads benefit from column pruning."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def for_each_partition_value(
    df: DataFrame, column: str, step: Callable[[DataFrame], None], **options: object
) -> None:
    """Partition ``df`` by an integer column and call ``step`` on each partition in ascending order.

    All partitions are staged in one pass with the given Parquet ``options``. Each is then read from its own
    files, without the partition column, and deleted after processing.
    """
    spark = df.sparkSession
    with scratch_folder(spark, "parts") as root:
        with _temporary_conf(spark, _MAX_WRITERS_KEY, MAX_OPEN_WRITERS):
            df.write.options(**options).partitionBy(column).parquet(root, mode="append")
        values = [
            name.partition("=")[2]
            for name in Location(spark, root).names()
            if name.startswith(f"{column}=")
        ]
        if _NULL_PARTITION in values:
            raise TypeError(f"{column} has to be an integer, but is null on some rows")
        min_partitions = int(
            spark.conf.get(_MIN_PARTITIONS_KEY, None)
            or spark.sparkContext.defaultParallelism
        )
        for value in sorted(map(int, values)):
            partition_dir = Location(spark, f"{root}/{column}={value}")
            partition_df = spark.read.schema(df.drop(column).schema).parquet(
                escape_glob(partition_dir.url)
            )
            # Each file holds one input split's rows for this partition. Packing several into a task enlarges its sort.
            with _temporary_conf(
                spark,
                _MIN_PARTITIONS_KEY,
                max(min_partitions, len(partition_df.inputFiles())),
            ):
                step(partition_df)
            partition_dir.remove()


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)
