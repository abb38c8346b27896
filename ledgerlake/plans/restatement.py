"""How the revenue of a sales month changed after the month was closed.

Late sales, cancellations and amendments keep arriving once a month's figures
have been reported. The report sets the state of the orders at the close of
each month against their state now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import revenue_cents
from ledgerlake.functions.numbers import is_zoned_timestamp, iso_date
from ledgerlake.session import table_job
from ledgerlake.sources.tables import read_table

MONTH_CLOSE_RESTATEMENT_SQL = """
WITH events AS (
  SELECT order_id, event_seq, status, quantity * unit_price_cents - discount_cents AS revenue,
         date_trunc('month', try_cast(sale_date AS DATE)) AS month,
         CASE WHEN regexp_matches(changed_at, '(Z|[+-][0-9]{2}:[0-9]{2})$')
              THEN try_cast(changed_at AS TIMESTAMPTZ) END AS changed
  FROM order_events),
months AS (SELECT DISTINCT month FROM events WHERE month IS NOT NULL),
closing AS (
  SELECT m.month AS closes, order_id, arg_max(struct_pack(month := e.month, status, revenue), event_seq) AS s
  FROM months m JOIN events e ON e.changed < (m.month + INTERVAL 1 MONTH)::TIMESTAMPTZ GROUP BY ALL),
latest AS (
  SELECT order_id, arg_max(struct_pack(month, status, revenue), event_seq) AS s FROM events GROUP BY ALL),
c AS (SELECT closes AS month, order_id, s.revenue AS revenue FROM closing
      WHERE s.status = 'completed' AND s.month = closes),
n AS (SELECT s.month AS month, order_id, s.revenue AS revenue FROM latest
      WHERE s.status = 'completed' AND s.month IS NOT NULL)
SELECT strftime(month, '%Y-%m') AS month,
       count(c.revenue) AS closed_orders, coalesce(sum(c.revenue), 0)::BIGINT AS closed_revenue_cents,
       count(n.revenue) AS current_orders, coalesce(sum(n.revenue), 0)::BIGINT AS current_revenue_cents,
       count(*) FILTER (c.revenue IS NULL) AS added_orders,
       count(*) FILTER (n.revenue IS NULL) AS removed_orders,
       count(*) FILTER (c.revenue <> n.revenue) AS amended_orders,
       (coalesce(sum(n.revenue), 0) - coalesce(sum(c.revenue), 0))::BIGINT AS delta_cents
FROM c FULL JOIN n USING (month, order_id) GROUP BY month
"""


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_close_restatement(events: DataFrame) -> DataFrame:
    """One row per sales month: orders and revenue at its close, now, and what moved between.

    An event belongs to every close after the month it was made in, so one image
    per order and month of change is enough: the log is reduced to those before
    anything is ordered, and an order with very many events stays small.
    """
    changed = F.when(is_zoned_timestamp(F.col("changed_at")), F.col("changed_at").try_cast("timestamp"))
    sold = F.when(F.col("status") == "completed", _month_number(iso_date(F.col("sale_date"))))
    revenue = revenue_cents(F.col("quantity"), F.col("unit_price_cents"), F.col("discount_cents"))
    image = F.struct("event_seq", sold.alias("month"), revenue.alias("revenue"))
    newest = events.select("order_id", _month_number(changed).alias("changed"), image.alias("image")) \
        .groupBy("order_id", "changed").agg(F.max("image").alias("image"))

    by_change = Window.partitionBy("order_id").orderBy("changed")
    held = newest.select(
        "order_id", "changed", F.lead("changed").over(by_change).alias("until"),
        F.max(F.when(F.col("changed").isNotNull(), F.col("image"))).over(by_change).alias("then"),
        F.max("image").over(by_change).alias("now"))
    at_close = (F.col("then.month") >= F.col("changed")) \
        & (F.col("until").isNull() | (F.col("then.month") < F.col("until")))
    is_last = F.col("until").isNull() & F.col("now.month").isNotNull()

    def entry(state: str, closed: bool) -> Column:
        return F.struct(F.col(f"{state}.month").alias("month"), F.lit(closed).alias("closed"),
                        F.col(f"{state}.revenue").alias("revenue"))

    states = held.select("order_id", F.explode(F.array(
        F.when(at_close, entry("then", True)), F.when(is_last, entry("now", False)))).alias("s")) \
        .where("s IS NOT NULL").select("order_id", "s.*")
    closed = F.col("closed")
    orders = states.groupBy("month", "order_id").agg(
        F.bool_or(closed).alias("was"), F.bool_or(~closed).alias("is"),
        F.max(F.when(closed, F.col("revenue"))).alias("before"),
        F.max(F.when(~closed, F.col("revenue"))).alias("after"))
    was, still, before, after = (F.col(c) for c in ("was", "is", "before", "after"))
    zero = F.lit(0).cast("bigint")
    months = orders.groupBy("month").agg(
        F.count_if(was).alias("closed_orders"), F.coalesce(F.sum(before), zero).alias("closed_revenue_cents"),
        F.count_if(still).alias("current_orders"), F.coalesce(F.sum(after), zero).alias("current_revenue_cents"),
        F.count_if(~was).alias("added_orders"), F.count_if(~still).alias("removed_orders"),
        F.count_if(was & still & ~before.eqNullSafe(after)).alias("amended_orders"))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return months.withColumn("month", name).withColumn(
        "delta_cents", F.col("current_revenue_cents") - F.col("closed_revenue_cents"))


@table_job
def month_close_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The restatement report over the whole change log."""
    return month_close_restatement(read_table(spark, tables_dir, "order_events"))
