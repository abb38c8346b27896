"""Gaps in the history of load runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.running import with_running
from ledgerlake.session import table_job
from ledgerlake.sources.tables import read_table

UNLOADED_LOG_STRETCHES_SQL = """
WITH covered AS (
  SELECT cursor_before AS low, cursor_after AS high FROM load_runs
  WHERE status = 'success' AND cursor_after > cursor_before),
ordered AS (
  SELECT low, max(high) OVER (ORDER BY low, high ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM covered),
gaps AS (SELECT reached + 1 AS first_seq, low AS last_seq FROM ordered WHERE low > reached)
SELECT first_seq, last_seq, last_seq - first_seq + 1 AS missing,
       (SELECT count(*) FROM load_runs WHERE status IS DISTINCT FROM 'success'
        AND cursor_before BETWEEN first_seq - 1 AND last_seq - 1) AS stopped_runs
FROM gaps
"""


def unloaded_stretches(runs: DataFrame) -> DataFrame:
    """Stretches of sequence numbers between loaded ones that no successful run covered.

    At each cursor position, the highest number reached by runs that start
    further down tells where the covered numbers end. Runs that stopped inside
    a stretch find its first number the same way, so no ranges have to be joined.
    """
    before, after = F.col("cursor_before"), F.col("cursor_after")
    success = F.col("status").eqNullSafe("success")
    positions = runs.where(before.isNotNull()).groupBy(before.alias("position")).agg(
        F.max(F.when(success & (after > before), after)).alias("reached"), F.count_if(~success).alias("stopped"))
    starts = F.col("reached").isNotNull()
    open_here = with_running(positions, "position", maxima=("reached",), inclusive=False) \
        .where((F.col("running_reached") < F.col("position"))
               | (~starts & (F.col("running_reached") == F.col("position"))))
    stretches = open_here.groupBy((F.col("running_reached") + 1).alias("first_seq")).agg(
        F.min(F.when(starts, F.col("position"))).alias("last_seq"),
        F.sum(F.when(starts, 0).otherwise(F.col("stopped"))).alias("stopped_runs"))
    return stretches.where("last_seq IS NOT NULL").select(
        "first_seq", "last_seq", (F.col("last_seq") - F.col("first_seq") + 1).alias("missing"), "stopped_runs")


@table_job
def unloaded_log_stretches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of the change log that the recorded runs skipped."""
    return unloaded_stretches(read_table(spark, tables_dir, "load_runs"))
