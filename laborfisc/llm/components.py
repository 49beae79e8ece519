"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laborfisc.llm.frames import hash_partition_id
from laborfisc.sources.scratch import materialize

# Salt each node's edges across this many join keys to avoid skew: one root may have most edges.
NUM_SALT_BUCKETS = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `root`, the smallest reachable node.

    Roots have no row of their own. Self-loops, duplicate edges and edges with a null endpoint are
    ignored. Each pass is materialized to the shared scratch directory, and the number of passes is
    logarithmic in practice.
    """
    valid_edges = edges.toDF("one", "other").filter("one != other")
    node = F.greatest("one", "other")
    root = F.least("one", "other")
    parent_edges = materialize(
        valid_edges.select(node.alias("node"), root.alias("root")).distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(materialize(_large_star(parent_edges))))
    return parent_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_neighbour(_symmetrize_edges(edges)).filter("other > node")
    return larger.select(
        F.col("other").alias("node"), F.least("node", "smallest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller = _with_min_neighbour(edges.withColumnRenamed("root", "other"))
    child = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return smaller.select(
        child.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    salted = edges.withColumn("salt", hash_partition_id(NUM_SALT_BUCKETS, "other"))
    minima = salted.groupBy("node", "salt").agg(F.min("other").alias("smallest"))
    minima = minima.withColumn(
        "smallest", F.min("smallest").over(Window.partitionBy("node"))
    )
    return salted.join(minima, ["node", "salt"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    degrees = _symmetrize_edges(edges).groupBy("node")
    degrees = degrees.agg(
        F.count("*").alias("degree"), F.min("other").alias("smallest")
    )
    return degrees.filter("smallest < node AND degree > 1").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").union(edges.select("root", "node"))
