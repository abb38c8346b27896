import os

import pytest
from pyspark.sql import functions as F
from ledgerlake.streaming.order_progress import OrderProgress, order_progress

SCHEMA = ("event_seq bigint, order_id bigint, sale_date string, category string, quantity bigint, "
          "unit_price_cents bigint, unit_cost_cents bigint, discount_cents bigint, status string, "
          "changed_at string")


def _events(spark, first, last, bad_at=None):
    rows = []
    for seq in range(first, last + 1):
        status = "shipped" if seq == bad_at else ("completed" if seq % 3 else "cancelled")
        rows.append((seq, seq % 7 + 1, "2026-01-%02d" % (seq % 28 + 1), " Cat ", seq % 4 + 1,
                     1000, 600, 0, status, "2026-01-01T00:00:00Z"))
    return spark.createDataFrame(rows, SCHEMA)


def _land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_progress_ignores_batches_and_restarts(spark, workdir):
    landing, progress = os.path.join(workdir, "landing"), OrderProgress(spark, f"{workdir}/progress")
    log = _events(spark, 1, 30, bad_at=15).withColumn(
        "changed_at", F.concat(F.lit("2026-01-01T00:"), F.lpad((F.col("event_seq") * 37 % 60).cast("string"), 2, "0"),
                               F.lit(":00.000007-03:00"))).checkpoint()
    _land(log.where("event_seq > 20"), landing)
    assert progress.update(landing).count() == 7
    _land(log.where("event_seq <= 9"), landing)
    _land(log.where("event_seq between 10 and 20"), landing)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    got = key(progress.update(landing))
    assert got == key(order_progress(log)) == key(progress.update(landing))
    assert sum(r[1] for r in got) == 29 and got[0][2].microsecond == 7 and got[0][2].hour == 3
    aside = spark.read.parquet(progress.set_aside).collect()
    assert [(r.event_seq, r.reasons) for r in aside] == [(15, "status_outside_domain;")]


def test_small_files_are_taken_in_together(spark, workdir):
    landing, progress = os.path.join(workdir, "landing"), OrderProgress(spark, f"{workdir}/progress")
    for first in (1, 11, 21):
        _land(_events(spark, first, first + 9), landing)
    assert progress.update(landing).agg(F.sum("events")).first()[0] == 30
    assert [name for name in os.listdir(progress.changes) if name.startswith("batch=")] == ["batch=0"]
