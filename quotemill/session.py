"""Local SparkSession setup and parallelism helpers. On a cluster, pass your own session to the jobs."""

from pyspark.sql import DataFrame, SparkSession

# Favour GC throughput over short pauses for batch jobs, and JIT-compile the large methods generated for wide tables.
JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:InitialRAMPercentage=10",
    "-XX:-DontCompileHugeMethods",
)

# Quotes expand to roughly 20x their on-disk size when a task sorts them.
TASK_INPUT_BYTES = 8 << 20

# Above this many shuffle partitions, Spark buffers each input split in full.
# That overhead is only worthwhile when the input per task is large.
UNBUFFERED_TASKS = 200
MAX_TASK_INPUT_BYTES = 64 << 20


def get_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a local SparkSession sized for ``cores`` and tuned for many small files."""
    options = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.codegen.cache.maxEntries": 1000,
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": True,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("quotemill")
        .config(map=options)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def full_parallelism(spark: SparkSession) -> int:
    """Return the task count for expensive stages: one per core in local mode, otherwise one per shuffle partition."""
    if is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sorting_parallelism(df: DataFrame) -> int:
    """Return a partition count for sorting ``df``, doubling ``full_parallelism`` until input per task is small enough.

    Steps that read the same files get the same count, so they can reuse a shuffle.
    """
    num_tasks = full_parallelism(df.sparkSession)
    input_bytes = _get_input_bytes(df)
    while input_bytes / num_tasks > (
        TASK_INPUT_BYTES if 2 * num_tasks <= UNBUFFERED_TASKS else MAX_TASK_INPUT_BYTES
    ):
        num_tasks *= 2
    return num_tasks


def _get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the distinct file relations read by ``df``, using Spark's existing file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = {
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    }
    return sum(
        rel.sizeInBytes()
        for rel in relations
        if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
