"""Running totals along one order over whole tables, without a task that sees every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.stats import ROWS_PER_RANGE
from ledgerlake.session import with_known_size


def with_running(rows: DataFrame, order_col: str, sums: tuple[str, ...] = (),
                 maxima: tuple[str, ...] = (), inclusive: bool = True) -> DataFrame:
    """``rows`` with ``running_<column>``: the sum or largest value up to each row.

    The row itself counts unless ``inclusive`` is false. Values of ``order_col`` must be unique. The rows are split into ranges that
    are summed side by side; one small row per range then carries the totals of
    the earlier ranges over. Nulls add nothing; a maximum without values is null.
    """
    stored = rows.checkpoint()
    ranges = stored.count() // ROWS_PER_RANGE + 1
    placed = stored.repartitionByRange(ranges, order_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = {c: F.sum for c in sums} | {c: F.max for c in maxima}
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("_range").agg(*[total(c).alias(c) for c, total in totals.items()]) \
        .select("_range", *[total(c).over(earlier).alias(f"_before_{c}") for c, total in totals.items()])
    upto = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    zero = F.lit(0)

    def running(c: str):
        own, before = totals[c](c).over(upto), F.col(f"_before_{c}")
        return F.greatest(own, before) if c in maxima else F.coalesce(own, zero) + F.coalesce(before, zero)

    return placed.join(with_known_size(carried, "running-totals"), "_range") \
        .select(*rows.columns, *[running(c).alias(f"running_{c}") for c in totals])
