"""Compare two versions of the order state by digests of order ranges.

Each version keeps a tree of digests: one per range of a hundred order numbers,
one per hundred of those ranges, and so on up to a single digest of everything.
Two versions are compared from the top, so that only digests below a difference
are read and no order moves. A digest covers at most a hundred digests of the level
below, so every task works on small groups and none reads a whole version.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.crypto import canonical_json
from ledgerlake.operators.changelog import latest_per_key
from ledgerlake.operators.stats import kth_value
from ledgerlake.plans.governance import completed_state
from ledgerlake.session import table_job, work_dir
from ledgerlake.sources.tables import read_table

FAN_OUT = 100
LEVELS = 4
#: Share of the log's events, in percent, that the earlier version has seen.
EARLIER_PERCENT = 99


def _combined(rows: DataFrame, level: int, order: str) -> DataFrame:
    """One digest per range: SHA-256 of the digests in it in rising ``order``, each followed by a newline."""
    lines = F.transform(F.array_sort(F.collect_list(F.struct(order, "digest"))), lambda x: F.concat(x["digest"], F.lit("\n")))
    number = F.floor(F.col(order) / FAN_OUT) if level < LEVELS else F.lit(0).cast("long")
    return rows.groupBy(number.alias("range_no")).agg(F.sum("rows").alias("rows"), F.sha2(F.array_join(lines, ""), 256).alias("digest"))


def range_digests(state: DataFrame, path: str) -> DataFrame:
    """Store ``(level, range_no, rows, digest)`` of an order state under ``path`` and return it.

    ``state`` has one row per ``order_id``. The last level is a single range.
    """
    text = state.withColumn("sale_date", F.date_format("sale_date", "yyyy-MM-dd"))
    below = text.select("order_id", F.lit(1).alias("rows"), F.sha2(canonical_json(text), 256).alias("digest"))
    spark, order = state.sparkSession, "order_id"
    for level in range(1, LEVELS + 1):
        _combined(below, level, order).write.parquet(f"{path}/level={level}")
        below, order = spark.read.parquet(f"{path}/level={level}"), "range_no"
    return spark.read.parquet(path)


def differing_ranges(spark: SparkSession, path_a: str, path_b: str) -> DataFrame:
    """``(level, range_no, rows_a, rows_b, digest_a, digest_b)`` of all ranges whose digests differ.

    Ranges that only one version has differ too. Levels are read from the top,
    each only where the level above differs.
    """
    found: list[DataFrame] = []
    for level in range(LEVELS, 0, -1):
        sides = []
        for side, path in (("a", path_a), ("b", path_b)):
            rows = spark.read.parquet(f"{path}/level={level}")
            if found:
                above = F.floor(F.col("range_no") / FAN_OUT) if level < LEVELS - 1 else F.lit(0).cast("long")
                rows = rows.withColumn("above", above).join(found[-1].select(F.col("range_no").alias("above")), "above", "left_semi")
            sides.append(rows.select("range_no", F.col("rows").alias(f"rows_{side}"), F.col("digest").alias(f"digest_{side}")))
        zero = F.lit(0).cast("long")
        found.append(sides[0].join(sides[1], "range_no", "full_outer").where(~F.col("digest_a").eqNullSafe(F.col("digest_b"))).select(
            F.lit(level).alias("level"), "range_no", F.coalesce("rows_a", zero).alias("rows_a"),
            F.coalesce("rows_b", zero).alias("rows_b"), "digest_a", "digest_b").checkpoint())
    return functools.reduce(DataFrame.unionByName, found)


@table_job
def version_range_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order ranges that the last hundredth of the change log altered."""
    events = read_table(spark, tables_dir, "order_events")
    n, root = events.count(), work_dir(spark, "version-ranges")
    if n:
        edge = kth_value(events, "event_seq", n * EARLIER_PERCENT // 100)
        earlier = events.where(F.col("event_seq") <= F.lit(edge))
    else:
        earlier = events
    for name, log in (("a", earlier), ("b", events)):
        range_digests(completed_state(latest_per_key(log)), f"{root}/{name}")
    return differing_ranges(spark, f"{root}/a", f"{root}/b")
