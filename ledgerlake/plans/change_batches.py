"""Take in named batches of order changes, as text and possibly delivered more than once.

A delivery (one attempt at a batch) is checked whole: one bad row refuses it. The
lowest attempt of a batch that passes is appended to the log, the others add
nothing. Refused rows are kept with the rules their delivery broke, and every
delivery is recorded, so loading the same deliveries again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import coerce_number, is_finite
from ledgerlake.operators import changelog as cl
from ledgerlake.operators.rules import Rule, any_null, reasons
from ledgerlake.session import table_job, work_dir
from ledgerlake.sources.tables import read_table, require_columns, stored_table

DELIVERY = ["batch_name", "attempt"]
BATCH_COLUMNS = ["arrival_id", *DELIVERY, *cl.EVENT_COLUMNS]
WHOLE_NUMBERS = ["event_seq", "order_id", "quantity", "unit_price_cents", "unit_cost_cents", "discount_cents"]
#: Arrival positions ordered together when a delivery's sequence is checked; a larger delivery takes several tasks.
ARRIVALS_PER_PART = 1_000_000


def typed_changes(batches: DataFrame) -> DataFrame:
    """The rows with whole numbers as such, and ``reasons``: codes of the rules each row breaks by itself."""
    require_columns(batches, BATCH_COLUMNS)
    missing, broken, typed = any_null(cl.EVENT_COLUMNS), F.lit(False), {}
    for name in WHOLE_NUMBERS:
        number = coerce_number(F.col(name))
        whole = F.when(is_finite(number) & (number == F.floor(number)), number.try_cast("bigint"))
        broken = broken | (F.col(name).isNotNull() & whole.isNull())
        typed[name] = whole
    rules = [Rule("missing_value", F.col("missing")), Rule("not_a_whole_number", F.col("broken")),
             *[r for r in cl.event_rules() if r.code != "missing_value"]]
    return batches.withColumns({"missing": missing, "broken": broken} | typed) \
        .select(*BATCH_COLUMNS, reasons(rules).alias("reasons"))


def falling_deliveries(changes: DataFrame) -> DataFrame:
    """Deliveries in which a sequence number does not exceed the one that arrived before it.

    Neighbours are compared inside parts of bounded size, then the ends of
    neighbouring parts with each other.
    """
    part = F.floor(F.col("arrival_id") / ARRIVALS_PER_PART)
    rows = changes.select(*DELIVERY, part.alias("part"), "arrival_id", "event_seq")
    before = F.lag("event_seq").over(Window.partitionBy(*DELIVERY, "part").orderBy("arrival_id"))
    parts = rows.withColumn("falls", F.coalesce(F.col("event_seq") <= before, F.lit(False))) \
        .groupBy(*DELIVERY, "part").agg(F.bool_or("falls").alias("falls"),
                                        F.min_by("event_seq", "arrival_id").alias("first"),
                                        F.max_by("event_seq", "arrival_id").alias("last"))
    left = F.lag("last").over(Window.partitionBy(*DELIVERY).orderBy("part"))
    return parts.withColumn("falls", F.col("falls") | F.coalesce(F.col("first") <= left, F.lit(False))) \
        .where("falls").select(*DELIVERY).distinct()


class ChangeBatchLog:
    """The combined log, the refused rows and the record of deliveries under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log, self.refused, self.deliveries = (f"{root}/{part}" for part in ("log", "refused", "deliveries"))

    def load(self, batches: DataFrame) -> DataFrame:
        """Append each new batch once and return the log, repeated order images included."""
        known = stored_table(self.spark, self.deliveries)
        if known is not None:
            batches = batches.join(known.select(*DELIVERY), DELIVERY, "left_anti").select(*batches.columns)
        changes = typed_changes(batches).checkpoint()
        own = changes.groupBy(*DELIVERY).agg(F.concat_ws("", F.array_sort(F.collect_set("reasons"))).alias("reasons"))
        falling = falling_deliveries(changes).withColumn("falling", F.lit("sequence_not_rising;"))
        judged = own.join(falling, DELIVERY, "left").select(
            *DELIVERY, F.concat("reasons", F.coalesce("falling", F.lit(""))).alias("broken"))
        log = stored_table(self.spark, self.log)
        appended = judged.where("broken = ''").groupBy("batch_name").agg(F.min("attempt").alias("attempt"))
        if log is not None:
            appended = appended.join(log.select("batch_name").distinct(), "batch_name", "left_anti")
        outcome = F.when(F.col("broken") != "", "failed").when(F.col("taken"), "appended").otherwise("repeated")
        # A run that stopped before it recorded its deliveries has stored their rows already.
        refused = stored_table(self.spark, self.refused)
        done = {kind: None if rows is None else rows.select(*DELIVERY).distinct()
                for kind, rows in (("failed", refused), ("appended", log))}
        if log is not None:
            appended = appended.select(*DELIVERY).unionByName(done["appended"])
        record = judged.join(appended.withColumn("taken", F.lit(True)), DELIVERY, "left") \
            .select(*DELIVERY, outcome.alias("outcome"), "broken").checkpoint()

        def rows_of(kind: str) -> DataFrame:
            rows = changes.join(record.where(F.col("outcome") == kind), DELIVERY)
            return rows if done[kind] is None else rows.join(done[kind], DELIVERY, "left_anti")

        rows_of("failed").select(*BATCH_COLUMNS, "reasons", "broken").write.mode("append").parquet(self.refused)
        rows_of("appended").select(*BATCH_COLUMNS).write.mode("append").parquet(self.log)
        record.write.mode("append").parquet(self.deliveries)
        return self.spark.read.parquet(self.log)


def order_state(log: DataFrame) -> DataFrame:
    """The newest image of every order in the log, with the batch it came in; the earliest arrival wins ties."""
    newest = Window.partitionBy("order_id").orderBy(F.desc("event_seq"), "arrival_id")
    latest = log.withColumn("nth", F.row_number().over(newest)).where("nth = 1")
    return cl.to_fact_rows(latest, keep=["batch_name"])


@table_job
def change_batch_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all delivered batches into a fresh log and return the state of its orders."""
    log = ChangeBatchLog(spark, work_dir(spark, "change-batches"))
    return order_state(log.load(read_table(spark, tables_dir, "change_batches")))
