"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tillroll.runtime.scratch import materialize


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given edges between numeric ``a`` and ``b``.

    Roots are omitted from the result. In each iteration, every node selects its smallest neighbour as its parent and
    is relinked to its grandparent, while its other edges are reassigned to the parents. This pointer jumping halves
    long chains. The only per-node aggregation is a minimum, and both sides of each join are materialized tables,
    which lets Spark split the skewed partitions of a very large component.
    """
    edges_df = materialize(_orient_links(links_df.select("a", "b")).distinct())
    while True:
        parents_df = materialize(edges_df.groupBy("a").agg(F.min("b").alias("parent")))
        b_parent_or_self = coalesce("above_b", "b")
        is_parent_edge = col("b") == col("parent")
        relinked_df = (
            edges_df.join(parents_df, "a")
            .join(parents_df.toDF("b", "above_b"), "b", "left")
            .select(
                when(is_parent_edge, col("a")).otherwise(col("parent")).alias("a"),
                b_parent_or_self.alias("b"),
                (~is_parent_edge | col("above_b").isNotNull()).alias("moved"),
            )
        )
        edges_df = materialize(
            _orient_links(relinked_df)
            .groupBy("a", "b")
            .agg(bool_or("moved").alias("moved"))
        )
        if not edges_df.filter("moved").count():
            return edges_df.select(col("a").alias("node"), col("b").alias("root"))


def _orient_links(links_df: DataFrame) -> DataFrame:
    return links_df.filter(col("a") != col("b")).withColumns(
        {"a": greatest("a", "b"), "b": least("a", "b")}
    )
