"""What tasks share: tables in the folder named by ``spark.checkpoint.dir``, and small read-only models."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import escape_glob
from quotemill.sources.scratch import scratch_folder, scratch_path

MAX_TOKENIZER_BYTES = 256 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each session's original shuffle cleanup setting, repeated once per active write as a reference count.
_RUNNING_WRITES: dict[SparkSession, list[str]] = {}
_LOCK = threading.Lock()

Materializer = Callable[..., DataFrame]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared scratch directory, where it survives executor loss."""
    return _write_and_reload(df, scratch_path(df.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` that accepts Parquet options. Its tables are deleted on exit."""
    with scratch_folder(spark, "work") as folder:
        yield lambda df, **options: _write_and_reload(
            df, f"{folder}/{uuid.uuid4().hex}", **options
        )


def _write_and_reload(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a table and read it back. Upstream shuffle files are no longer needed, so they are deleted immediately."""
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. Threads share the session config, so the last write to finish restores the setting."""
    with _LOCK:
        active_writes = _RUNNING_WRITES.setdefault(spark, [])
        active_writes.append(
            active_writes[0] if active_writes else spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        with _LOCK:
            original_value = active_writes.pop()
            if not active_writes:
                del _RUNNING_WRITES[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def broadcast_factory(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Broadcast bounded-size ``args`` and return a getter that tasks call for ``factory(*args)``, cached per process."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the driver, checking that it is small enough to broadcast."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return Path(path).read_bytes()
