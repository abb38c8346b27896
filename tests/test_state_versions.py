"""Monthly versions of the order state against states computed separately for every month."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import changelog as cl
from ledgerlake.plans.governance import VerificationFailed, completed_state
from ledgerlake.plans.state_versions import StateVersions
from ledgerlake.session import apply_session_defaults


def test_versions_equal_states_by_month(spark, tables, workdir):
    apply_session_defaults(spark)
    events = spark.read.parquet(f"{tables}/sf0.001/order_events.parquet")
    # A gap of several months, so that some versions change nothing.
    events = events.where(~F.col("changed_at").between("2024-05", "2024-08")).checkpoint()
    zoned = events.where(F.col("changed_at").rlike("(Z|[+-][0-9]{2}:[0-9]{2})$")) \
        .withColumn("month", F.date_format(F.col("changed_at").cast("timestamp"), "yyyy-MM")).checkpoint()
    kept = StateVersions(spark, workdir)
    kept.write(events)
    report = {r["month"]: r for r in kept.report().collect()}
    assert {"2024-05", "2024-06", "2024-07"} <= report.keys()
    assert min(report) == zoned.agg(F.min("month")).first()[0] and max(report) == zoned.agg(F.max("month")).first()[0]

    before = {}
    for month in sorted(report):
        state = completed_state(cl.latest_per_key(zoned.where(F.col("month") <= month).select(*events.columns)))
        now, r = {row["order_id"]: tuple(row) for row in state.collect()}, report[month]
        assert (r["rows"], r["revenue_cents"]) == (len(now), sum(row[4] for row in now.values()))
        assert r["revenue_delta_cents"] == r["revenue_cents"] - sum(row[4] for row in before.values())
        assert (r["added"], r["removed"]) == (len(now.keys() - before.keys()), len(before.keys() - now.keys()))
        assert r["changed"] == sum(now[k] != before[k] for k in now.keys() & before.keys())
        share = (len(now) - len(before)) * 100 / len(before) if before else None
        assert r["row_change_pct"] == (None if share is None else pytest.approx(share))
        assert r["alert"] == (share is not None and abs(share) > 30)
        before = now
    middle = sorted(report)[-4]
    state = completed_state(cl.latest_per_key(zoned.where(F.col("month") <= middle).select(*events.columns)))
    assert sorted(map(tuple, kept.version(middle).collect())) == sorted(map(tuple, state.collect()))

    spark.read.parquet(kept.changes).where("change = 'added'").limit(1).drop("month") \
        .write.mode("append").parquet(f"{kept.changes}/month={2024 * 12 + 2}")
    with pytest.raises(VerificationFailed, match="2024-03"):
        kept.report()


def test_log_without_events(spark, tables, workdir):
    kept = StateVersions(spark, workdir)
    kept.write(spark.read.parquet(f"{tables}/sf0.001/order_events.parquet").limit(0))
    assert kept.report().count() == 0
