"""Load the sales feed row by row: bad rows are set aside, the rest of their file loads.

The strict load in ``plans.sales`` refuses a file for a single bad row. Here a
row is quarantined with all the rules it broke, and so are rows of one file that
disagree about a sale id, because no version can be chosen.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.rules import Rule, reasons
from ledgerlake.plans.sales import FEED_SCHEMA, insert_if_absent, sales_rules, with_catalog_flag
from ledgerlake.session import table_job, work_dir
from ledgerlake.sources.tables import read_table, require_schema, stored_table

SALES_ROW_QUARANTINE_SQL = """
WITH feed AS (SELECT DISTINCT * FROM sale_records),
flags AS (
  SELECT f.*, c.product_id IS NOT NULL AS known,
         count(*) OVER (PARTITION BY f.source_file, f.sale_id) AS versions
  FROM feed f LEFT JOIN product_catalog c USING (product_id)),
good AS (
  SELECT * EXCLUDE (known, versions), row_number() OVER (PARTITION BY sale_id ORDER BY source_file) AS nth
  FROM flags
  WHERE sale_id IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0 AND unit_price_cents >= 0
    AND unit_cost_cents >= 0 AND discount_cents >= 0
    AND discount_cents::HUGEINT <= quantity::HUGEINT * unit_price_cents::HUGEINT
    AND status IN ('completed', 'pending', 'cancelled') AND known AND versions = 1)
SELECT * EXCLUDE (nth) FROM good WHERE nth = 1
"""


def judge_rows(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct rows of the feed with ``reasons``, the codes of all rules broken ('' for good rows)."""
    require_schema(feed, FEED_SCHEMA)
    rows = feed.distinct()
    disputed = rows.groupBy("source_file", "sale_id").agg(F.count(F.lit(1)).alias("versions")) \
        .where("versions > 1").select("source_file", "sale_id", F.lit(True).alias("disputed"))
    rules = [*sales_rules(), Rule("repeated_sale_id", F.col("disputed"))]
    return with_catalog_flag(rows, catalog).join(disputed, ["source_file", "sale_id"], "left") \
        .select(*FEED_SCHEMA.fieldNames(), reasons(rules).alias("reasons"))


class QuarantiningStore:
    """The sales store, its quarantine and the counts of every load, kept under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.sales, self.quarantine, self.counts = (f"{root}/{part}" for part in ("sales", "quarantine", "counts"))

    def load(self, feed: DataFrame, catalog: DataFrame) -> DataFrame:
        """Store the good rows whose sale id is new, earlier files first; a repeated load adds no row."""
        judged = judge_rows(feed, catalog).checkpoint()
        good, bad = judged.where("reasons = ''").drop("reasons"), judged.where("reasons <> ''")
        columns = FEED_SCHEMA.fieldNames()
        first = good.groupBy("sale_id").agg(F.min(F.struct("source_file", F.struct(*columns).alias("row")))
                                            .alias("first")).select("first.row.*")
        new = insert_if_absent(stored_table(self.spark, self.sales), first, "sale_id").checkpoint()
        known = stored_table(self.spark, self.quarantine)
        (bad if known is None else bad.subtract(known)).write.mode("append").parquet(self.quarantine)
        new.write.mode("append").parquet(self.sales)
        tallies = [judged.groupBy("source_file").agg(F.count_if(F.col("reasons") == "").alias("good"),
                                                     F.count_if(F.col("reasons") != "").alias("quarantined")),
                   new.groupBy("source_file").agg(F.count(F.lit(1)).alias("stored"))]
        per_file = functools.reduce(lambda a, b: a.join(b, "source_file", "left"), tallies).fillna(0, ["stored"])
        per_file.select("source_file", "stored", (F.col("good") - F.col("stored")).alias("repeated"), "quarantined") \
            .withColumn("loaded_at", F.current_timestamp()).write.mode("append").parquet(self.counts)
        return self.spark.read.schema(FEED_SCHEMA).parquet(self.sales)


@table_job
def sales_load_row_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole feed into a fresh store and return the stored sales."""
    store = QuarantiningStore(spark, work_dir(spark, "sales-quarantine"))
    return store.load(read_table(spark, tables_dir, "sale_records"), read_table(spark, tables_dir, "product_catalog"))
