"""Connected components of a graph given as a table of links.

Alternates the large-star and small-star steps of Kiveris et al. (Connected
Components in MapReduce and Beyond, 2014): every node hands its neighbours to
the smallest node it knows, until each component is a star around its smallest
member. A step is one aggregation and one join over the links, so no task
holds a component and nothing but two totals per step reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    # Every link points from its larger node a to its smaller node b here.
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = (links.join(least, "a").where("b <> m")
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _totals(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"),
                    F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["x"], row["s"]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node that is not the smallest of its component.

    ``links`` has two long columns; direction, repeats and self-links do not
    matter, rows with a null end are ignored. Nodes missing from the result
    are their own component. Lineage is cut after every step with
    ``checkpoint()``, so a lost executor costs one step at most.
    """
    x, y = links.columns
    current = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where(
        F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(x) != F.col(y))).distinct().checkpoint()
    before = _totals(current)
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint()
        after = _totals(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
