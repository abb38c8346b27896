"""Hot keys (a third of all rows on one key) keep results whole and exact."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.operators import changelog as cl
from ledgerlake.plans import delivery as dv

SCHEMA = ("event_seq bigint, order_id bigint, sale_date string, category string, quantity bigint, "
          "unit_price_cents bigint, unit_cost_cents bigint, discount_cents bigint, status string, "
          "changed_at string")


def test_hot_order_in_change_log(spark):
    rows = [(i, 1 if i % 3 == 0 else i, "2026-01-01", "Cat", 1 + i % 4, 100, 60, 0, "completed",
             "2026-01-01T00:00:00Z") for i in range(1, 3001)]
    log = spark.createDataFrame(rows, SCHEMA).repartition(8)
    latest = {r.order_id: r.event_seq for r in cl.latest_per_key(log).collect()}
    assert latest[1] == 3000 and len(latest) == 2000


def test_many_null_ids_conflict_together(spark):
    cols = ", ".join(f"{c} string" for c in dv.RAW_COLUMNS)
    rows = [(None if i % 3 == 0 else f"ORD{i}", "2025-01-01", str(10 + i), "1", "5", "web",
             "north", "1", "1") for i in range(3000)]
    tagged = dv.tag_rows(spark.createDataFrame(rows, cols).repartition(8))
    quarantined = dv.quarantine_rows(tagged).where(F.col("order_id").isNull())
    assert quarantined.count() == 1000
    assert {r.reasons for r in quarantined.select("reasons").distinct().collect()} == \
        {"conflicting_id;invalid_id;"}
    assert dv.clean_rows(tagged).count() == 2000
