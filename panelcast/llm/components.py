"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import saved


def _relinked(links: DataFrame, upward: bool) -> DataFrame:
    """Tie neighbours of each node ``a`` to the smallest of them.

    ``upward``: the larger neighbours of a node; else a node and its smaller ones.
    Minima are aggregated before the shuffle and joined back, so that a node
    with very many neighbours is never gathered in one task.
    """
    if upward:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    joined = links.join(low.withColumn("low", F.least("a", "low")), "a")
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b"))
        )
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link; the component is its smallest node.

    ``links`` has two columns of node ids, in any order, with repeats allowed.
    Rows with a null are ignored, as are links of a node to itself. The number
    of rounds grows with the logarithm of the longest path.
    """
    pairs = links.toDF("a", "b").where("a is not null and b is not null and a != b")
    links = saved(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def is_forest(df: DataFrame) -> bool:
        """Every node hangs on one root, and no root hangs on another node."""
        twice = df.groupBy("a").count().where("count > 1").select("a")
        return twice.unionByName(df.join(df.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a")).isEmpty()

    while not is_forest(links):
        links = saved(_relinked(_relinked(links, upward=True), upward=False))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
