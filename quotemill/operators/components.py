"""Connected components using the large-star and small-star steps of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame

from quotemill.functions.sql import aggregate
from quotemill.operators.joins import enable_skew_split
from quotemill.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given edges from a ``node`` to a smaller ``root``.

    The minimum node itself has no output row. The number of iterations is logarithmic in the longest path.
    A high-degree node's neighbours are aggregated or joined across tasks, never collected into one.
    """
    edges = materialize(edges.select("node", "root").distinct())
    # The edge count never grows, and is often far below the row count that the session's partitions are sized for.
    num_partitions = max(
        edges.count() // EDGES_PER_TASK,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    while not _is_star_forest(edges := edges.coalesce(num_partitions)):
        edges = materialize(
            _small_star(materialize(_large_star(edges)).coalesce(num_partitions))
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each node has exactly one root and no root is itself a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (name, is_child)")
    degrees = aggregate(
        endpoints, ["name"], {"mentions": "count(*)", "as_child": "sum(is_child)"}
    )
    return degrees.filter("as_child > 0 AND mentions > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to the minimum of its root and that root's neighbours."""
    min_roots = aggregate(edges, ["node"], {"least": "min(root)"}).withColumnRenamed(
        "node", "root"
    )
    return edges.join(enable_skew_split(min_roots), "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its roots to the minimum of those roots."""
    min_roots = aggregate(edges, ["node"], {"least": "min(root)"})
    joined = edges.join(enable_skew_split(min_roots), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
