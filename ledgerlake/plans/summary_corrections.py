"""A daily summary kept current by corrections instead of being recomputed.

Every batch taken into the order log changes some orders. Each of these takes
its old figures out of the day and category it was in and adds its new ones
where it is now; the sums are the batch's corrections. Whoever holds a copy of
the summary applies them and has the figures of the new state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators import changelog as cl
from ledgerlake.plans.change_batches import ChangeBatchLog
from ledgerlake.session import table_job, with_known_size, work_dir
from ledgerlake.sources import files
from ledgerlake.sources.tables import read_table

GROUP = ["sale_date", "category"]
MONEY = ["revenue_cents", "cost_cents", "profit_cents"]
CHANGES = ["orders_change", "revenue_change_cents", "cost_change_cents", "profit_change_cents"]


def batch_images(log: DataFrame) -> DataFrame:
    """``(order_id, batch_name, turn, image)``: the image of each order that counts within each batch.

    Batches take their turn in order of their first arrival. Images compare by
    sequence number, then by earlier arrival.
    """
    turns = with_known_size(log.groupBy("batch_name").agg(F.min("arrival_id").alias("turn")), "batch-turns")
    image = F.struct("event_seq", (-F.col("arrival_id")).alias("earliness"), *GROUP,
                     (F.col("status") == "completed").alias("completed"), *MONEY)
    return cl.to_fact_rows(log, keep=["batch_name", "arrival_id"]).groupBy("order_id", "batch_name") \
        .agg(F.max(image).alias("image")).join(turns, "batch_name").select("order_id", "batch_name", "turn", "image")


def corrections(images: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """What each batch changes in the daily summary; ``orders`` holds the images from before all of them."""
    if orders is not None:
        # Only orders that the batches touch can change.
        held = orders.join(images.select("order_id").distinct(), "order_id", "left_semi")
        images = images.unionByName(held.select(
            "order_id", F.lit(None).cast("string").alias("batch_name"), F.lit(None).cast("bigint").alias("turn"),
            "image"))
    in_turn = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("turn"))
    states = images.select(
        "batch_name", F.max("image").over(in_turn.rowsBetween(Window.unboundedPreceding, -1)).alias("old"),
        F.max("image").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)).alias("new"))
    moves = states.where(F.col("batch_name").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).select(
        "batch_name", F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("image")),
                                        F.struct(F.lit(1).alias("sign"), F.col("new").alias("image")))).alias("m")) \
        .select("batch_name", "m.sign", "m.image.*").where("completed")
    changed = moves.groupBy("batch_name", *GROUP).agg(
        F.sum("sign").alias(CHANGES[0]),
        *[F.sum(F.col("sign") * F.col(c)).alias(name) for c, name in zip(MONEY, CHANGES[1:], strict=True)])
    return changed.where(" OR ".join(f"{c} <> 0" for c in CHANGES))


class CorrectedSummary:
    """A stored daily summary that takes in every batch of the log once.

    The summary, the orders it stands for and the names of the batches are
    written as one generation that counts once its manifest exists, so a run
    that stops in between is simply repeated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _stored(self, part: str) -> DataFrame | None:
        generation = files.latest_committed(self.spark, self.root)
        return None if generation is None else self.spark.read.parquet(f"{generation}/{part}")

    def summary(self) -> DataFrame | None:
        """Completed orders, revenue, cost and profit by day and category, or None before the first update."""
        return self._stored("summary")

    def update(self, log: DataFrame) -> DataFrame:
        """Apply the batches of ``log`` that are new to the summary and return their corrections."""
        summary, orders, batches = (self._stored(part) for part in ("summary", "orders", "batches"))
        if batches is not None:
            log = log.join(batches, "batch_name", "left_anti")
        images = batch_images(log).checkpoint()
        target = files.new_generation(self.root)
        corrections(images, orders).write.parquet(f"{target}/corrections")
        made = self.spark.read.parquet(f"{target}/corrections")

        figures = made.select(*GROUP, *[F.col(c).alias(name) for c, name in zip(CHANGES, ["orders", *MONEY],
                                                                                strict=True)])
        newest, names = images.select("order_id", "image"), images.select("batch_name").distinct()
        if summary is not None:
            figures, newest, names = figures.unionByName(summary), newest.unionByName(orders), names.union(batches)
        figures.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ["orders", *MONEY]]).where("orders <> 0") \
            .write.parquet(f"{target}/summary")
        newest.groupBy("order_id").agg(F.max("image").alias("image")).write.parquet(f"{target}/orders")
        names.write.parquet(f"{target}/batches")
        files.write_json_records(self.spark, [{"parts": ["summary", "orders", "batches", "corrections"]}],
                                 f"{target}/manifest")
        return made


@table_job
def daily_summary_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all delivered batches, bring the daily summary up to date and return each batch's corrections."""
    root = work_dir(spark, "summary-corrections")
    log = ChangeBatchLog(spark, f"{root}/log").load(read_table(spark, tables_dir, "change_batches"))
    return CorrectedSummary(spark, f"{root}/summary").update(log)
