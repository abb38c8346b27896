"""What the order state held at any moment, for every moment at once.

A figure quoted from a query can be traced by asking what the orders were at
the time. Instead of rebuilding the state for each moment, the log is turned
into changes of the figures, and running totals along time answer all moments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import revenue_cents
from ledgerlake.functions.numbers import is_zoned_timestamp
from ledgerlake.operators.running import with_running
from ledgerlake.session import table_job
from ledgerlake.sources.tables import read_table

FIGURES = ("orders", "completed_orders", "revenue_cents")

FIGURES_AT_QUERY_TIME_SQL = """
WITH events AS (
  SELECT order_id, event_seq, status, quantity * unit_price_cents - discount_cents AS revenue,
         CASE WHEN regexp_matches(changed_at, '(Z|[+-][0-9]{2}:[0-9]{2})$')
              THEN try_cast(changed_at AS TIMESTAMPTZ) END AS changed
  FROM order_events),
asked AS (
  SELECT request_id, requested_at, role FROM access_requests a
  WHERE action = 'query' AND EXISTS (SELECT 1 FROM role_grants g WHERE g.role = a.role AND g.action = a.action)),
states AS (
  SELECT request_id, order_id, arg_max(struct_pack(status, revenue), event_seq) AS s
  FROM asked JOIN events ON changed <= requested_at GROUP BY ALL)
SELECT request_id, requested_at, role, count(order_id) AS orders,
       count(*) FILTER (s.status = 'completed') AS completed_orders,
       coalesce(sum(s.revenue) FILTER (s.status = 'completed'), 0)::BIGINT AS revenue_cents
FROM asked LEFT JOIN states USING (request_id) GROUP BY ALL
"""


def figure_changes(events: DataFrame) -> DataFrame:
    """``(at, orders, completed_orders, revenue_cents)``: by how much the figures moved at each instant.

    An order's state is the image with the highest sequence number among those
    changed so far, so an older image that is dated later moves nothing. Images
    are compared within a day first and then between days, which keeps an order
    with very many events out of a single task. Times without a zone are left out.
    """
    changed = F.when(is_zoned_timestamp(F.col("changed_at")), F.col("changed_at").try_cast("timestamp"))
    done = F.coalesce(F.col("status") == "completed", F.lit(False))
    revenue = revenue_cents(F.col("quantity"), F.col("unit_price_cents"), F.col("discount_cents"))
    image = F.struct("event_seq", F.lit(1).alias("orders"), done.cast("int").alias("completed_orders"),
                     F.when(done, revenue).otherwise(0).alias("revenue_cents"))
    images = events.select("order_id", changed.alias("at"), image.alias("image")).where("at IS NOT NULL") \
        .groupBy("order_id", "at").agg(F.max("image").alias("image")).withColumn("day", F.to_date("at"))

    def earlier(*by: str, order: str):
        return F.max("image").over(Window.partitionBy(*by).orderBy(order)
                                   .rowsBetween(Window.unboundedPreceding, -1))

    days = images.groupBy("order_id", "day").agg(F.max("image").alias("image")) \
        .select("order_id", "day", earlier("order_id", order="day").alias("carried"))
    moves = images.withColumn("same_day", earlier("order_id", "day", order="at")).join(days, ["order_id", "day"]) \
        .select("at", "image", F.greatest("same_day", "carried").alias("old")) \
        .where("old IS NULL OR image.event_seq > old.event_seq")
    return moves.groupBy("at").agg(*[
        F.sum(F.col(f"image.{c}") - F.coalesce(F.col(f"old.{c}"), F.lit(0))).alias(c) for c in FIGURES])


def figures_at(events: DataFrame, moments: DataFrame, at: str) -> DataFrame:
    """``moments`` with the orders, completed orders and their revenue in the state at the time in column ``at``."""
    asked = moments.select(F.col(at).alias("at")).where("at IS NOT NULL").distinct() \
        .select("at", *[F.lit(0).cast("bigint").alias(c) for c in FIGURES], F.lit(True).alias("asked"))
    timeline = figure_changes(events).withColumn("asked", F.lit(False)).unionByName(asked) \
        .groupBy("at").agg(*[F.sum(c).alias(c) for c in FIGURES], F.bool_or("asked").alias("asked"))
    known = with_running(timeline, "at", sums=FIGURES).where("asked") \
        .select(F.col("at").alias(at), *[F.col(f"running_{c}").alias(c) for c in FIGURES])
    return moments.join(known, at, "left").select(
        *moments.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in FIGURES])


@table_job
def figures_at_query_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every query a role was allowed to make, with the figures of the order state at that time."""
    grants = read_table(spark, tables_dir, "role_grants").select("role", "action").distinct()
    queries = read_table(spark, tables_dir, "access_requests").where(F.col("action") == "query") \
        .join(grants, ["role", "action"], "left_semi").select("request_id", "requested_at", "role")
    return figures_at(read_table(spark, tables_dir, "order_events"), queries, "requested_at")
