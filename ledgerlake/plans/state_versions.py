"""A version of the order state for every month end, and what each changed against the one before.

A version is stored as the orders in which it differs from the previous one, so
all versions together grow with the change log and not with the number of
months. Its figures and a fingerprint of its rows are kept beside it; a version
is compared with its predecessor only if the stored rows of both still match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.crypto import canonical_json
from ledgerlake.functions.numbers import is_zoned_timestamp
from ledgerlake.operators import changelog as cl
from ledgerlake.operators.fingerprint import digest_fingerprint
from ledgerlake.plans.governance import ALERT_THRESHOLD_PCT, VerificationFailed
from ledgerlake.session import table_job, work_dir
from ledgerlake.sources.tables import read_table

ROW = ["sale_date", "category", "quantity", "revenue_cents", "cost_cents", "profit_cents"]
CHANGE_COLUMNS = ["order_id", "change", *ROW, "revenue_change"]
KINDS = ("added", "removed", "changed")


def _month_number(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at) - 1


def _month_name(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def monthly_changes(events: DataFrame) -> DataFrame:
    """``(month, order_id, change, ...)``: orders that enter, leave or change in the version of a month.

    A version holds the completed orders by the events dated before the month's
    end, the highest sequence number deciding. Only the newest image of an order
    in each month matters, so an order with very many events stays small. A
    removed order has no row values. ``month`` counts months from year 0.
    """
    at = F.when(is_zoned_timestamp(F.col("changed_at")), F.col("changed_at").try_cast("timestamp"))
    image = F.struct("event_seq", F.when(F.col("status") == "completed", F.struct(*ROW)).alias("row"))
    images = cl.to_fact_rows(events).withColumn("month", _month_number(at)).where("month IS NOT NULL") \
        .groupBy("order_id", "month").agg(F.max(image).alias("image"))
    by_month = Window.partitionBy("order_id").orderBy("month")
    old = F.max("image").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    new = F.max("image").over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    before, after, zero = F.col("old.row"), F.col("new.row"), F.lit(0)
    change = F.when(before.isNull() & after.isNotNull(), "added").when(before.isNotNull() & after.isNull(), "removed") \
        .when(~before.eqNullSafe(after), "changed")
    return images.select("order_id", "month", old.alias("old"), new.alias("new")).select(
        "month", "order_id", change.alias("change"), *[after[c].alias(c) for c in ROW],
        (F.coalesce(after["revenue_cents"], zero) - F.coalesce(before["revenue_cents"], zero)).alias("revenue_change")) \
        .where("change IS NOT NULL")


class StateVersions:
    """The monthly versions of one order log under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.changes, self.figures = spark, f"{root}/changes", f"{root}/figures"

    def write(self, events: DataFrame) -> None:
        """Store every version once, then the figures of all; months without changes have a version too."""
        monthly_changes(events).write.partitionBy("month").parquet(self.changes)
        at = F.when(is_zoned_timestamp(F.col("changed_at")), F.col("changed_at").try_cast("timestamp"))
        span = events.agg(F.min(_month_number(at)).alias("first"), F.max(_month_number(at)).alias("last"))
        months = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("month"))
        stored, zero = self._changes(), F.lit(0).cast("bigint")
        totals = stored.groupBy("month").agg(*[F.count_if(F.col("change") == k).alias(k) for k in KINDS],
                                             F.sum("revenue_change").alias("revenue_delta_cents"))
        every = months.join(totals, "month", "left").join(self._fingerprints(), "month", "left") \
            .select("month", "fingerprint", *[F.coalesce(c, zero).alias(c) for c in (*KINDS, "revenue_delta_cents")])
        # One row per month: a single small window.
        upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
        every.select("*", F.sum(F.col("added") - F.col("removed")).over(upto).alias("rows"),
                     F.sum("revenue_delta_cents").over(upto).alias("revenue_cents")).write.parquet(self.figures)

    def _changes(self) -> DataFrame:
        schema = "order_id long, change string, sale_date date, category string, quantity long, revenue_cents long, " \
                 "cost_cents long, profit_cents long, revenue_change long, month int"
        return self.spark.read.schema(schema).parquet(self.changes)

    def _fingerprints(self) -> DataFrame:
        rows = self._changes()
        return digest_fingerprint(rows.select("month", F.sha2(canonical_json(rows, CHANGE_COLUMNS), 256).alias("digest")),
                                  by=("month",)).select("month", "fingerprint")

    def verify(self) -> None:
        """Fail if the stored rows of any version are not those its figures were made from."""
        kept = self.spark.read.parquet(self.figures).select("month", F.col("fingerprint").alias("kept"))
        odd = kept.join(self._fingerprints(), "month", "full_outer") \
            .where(~F.col("kept").eqNullSafe(F.col("fingerprint"))).agg(F.min("month").alias("month")) \
            .select(_month_name(F.col("month")).alias("name"), "month").first()
        if odd["month"] is not None:
            raise VerificationFailed(f"stored rows of version {odd['name']} were changed")

    def version(self, month: str) -> DataFrame:
        """The completed orders at the end of a month ('YYYY-MM'), put together from the changes up to it."""
        self.verify()
        year, number = month.split("-")
        newest = F.max_by(F.struct("change", *ROW), "month").alias("state")
        return self._changes().where(F.col("month") <= int(year) * 12 + int(number) - 1) \
            .groupBy("order_id").agg(newest).where("state.change <> 'removed'") \
            .select("order_id", *[f"state.{c}" for c in ROW])

    def report(self) -> DataFrame:
        """One row per verified version: its figures and how it differs from the one before."""
        self.verify()
        before = F.col("rows") - F.col("added") + F.col("removed")
        change = F.when(before != 0, (F.col("rows") - before).cast("double") * 100.0 / before)
        return self.spark.read.parquet(self.figures).select(
            _month_name(F.col("month")).alias("month"), "rows", "revenue_cents", *KINDS, "revenue_delta_cents",
            change.alias("row_change_pct"), F.coalesce(F.abs(change) > ALERT_THRESHOLD_PCT, F.lit(False)).alias("alert"))


@table_job
def version_history_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version the order state at every month end and report the versions."""
    versions = StateVersions(spark, work_dir(spark, "state-versions"))
    versions.write(read_table(spark, tables_dir, "order_events"))
    return versions.report()
