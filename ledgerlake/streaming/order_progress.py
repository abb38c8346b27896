"""Every order's progress, kept current while its changes arrive as a stream.

Spark's state store holds, per order, the newest image and the earliest times seen
so far. A micro-batch reads and writes the state of the orders it mentions and no
others, and its changed rows are appended to the progress table, so the cost of a
batch follows its own size and not that of the history. Every batch also visits each
partition of the state, so small files are taken in together. There is no watermark: an
event may be late by any amount, and since all figures are minima, maxima and
counts, the order of arrival does not matter.

For many millions of orders, keep the state on disk by setting
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import changelog as cl
from ledgerlake.operators.rules import reasons
from ledgerlake.session import table_job, work_dir
from ledgerlake.sources.tables import path_exists, table_path
from ledgerlake.streaming.changelog_stream import EVENT_SCHEMA

PROGRESS_SCHEMA = ("order_id bigint, events bigint, first_event_at timestamp, first_completed_at timestamp, "
                   "event_seq bigint, sale_date date, category string, status string, revenue_cents bigint")
_NEWEST = ["event_seq", "sale_date", "category", "status", "revenue_cents"]


def judged_events(events: DataFrame) -> DataFrame:
    """Change-log events with ``reasons``, the codes of all rules an event breaks by itself ('' for none).

    Sequence numbers are unique in the log, so no event has to be compared with others.
    """
    return events.withColumn("reasons", reasons(cl.event_rules()))


def order_progress(events: DataFrame) -> DataFrame:
    """One row per order over events without a broken rule; ``events`` may be a table or a stream."""
    good = judged_events(events).where("reasons = ''")
    image = cl.to_fact_rows(good).withColumn("at", F.col("changed_at").cast("timestamp"))
    return image.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("at").alias("first_event_at"),
        F.min(F.when(F.col("status") == "completed", F.col("at"))).alias("first_completed_at"),
        F.max(F.struct(*_NEWEST)).alias("newest")).select(
            "order_id", "events", "first_event_at", "first_completed_at", "newest.*")


class OrderProgress:
    """The progress table, the events set aside and the stream's checkpoints under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.changes, self.set_aside, self.checkpoints = (f"{root}/{part}" for part in ("changes", "set_aside", "checkpoints"))

    def update(self, source: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
        """Take in all files of ``source`` not read before and return the table.

        A micro-batch takes files of ``bytes_per_batch`` together, at least one.

        An event that breaks a rule is set aside alone, with the rules it broke.
        Any error stops the stream and is raised; the next call goes on from the
        last finished micro-batch.
        """
        def append(changed: DataFrame, batch: int) -> None:
            # A repeated batch writes the same rows again, which does not change the newest ones.
            changed.write.mode("append").parquet(f"{self.changes}/batch={batch}")

        stream = functools.partial(self.spark.readStream.schema(EVENT_SCHEMA)
                                   .option("maxBytesPerTrigger", bytes_per_batch).parquet, source)
        started = [
            order_progress(stream()).writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", f"{self.checkpoints}/progress").trigger(availableNow=True).start(),
            judged_events(stream()).where("reasons <> ''").writeStream.format("parquet").option("path", self.set_aside)
            .option("checkpointLocation", f"{self.checkpoints}/set_aside").trigger(availableNow=True).start()]
        try:
            for query in started:
                query.awaitTermination()
        finally:
            for query in started:
                query.stop()
        return self.read()

    def read(self) -> DataFrame:
        """The newest row of every order."""
        if not path_exists(self.spark, self.changes):
            return self.spark.createDataFrame([], PROGRESS_SCHEMA)
        rows = self.spark.read.schema(f"{PROGRESS_SCHEMA}, batch bigint").parquet(self.changes)
        columns = [c for c in rows.columns if c not in ("order_id", "batch")]
        return rows.groupBy("order_id").agg(F.max_by(F.struct(*columns), "batch").alias("row")).select("order_id", "row.*")


@table_job
def streaming_order_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the change log as a stream into a fresh progress table and return it."""
    # A stream takes a folder or a pattern; the table may be a single file, which the pattern names.
    log = table_path(tables_dir, "{order_events}")
    return OrderProgress(spark, work_dir(spark, "order-progress")).update(log)
