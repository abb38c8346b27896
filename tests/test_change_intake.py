"""Catching up past defects, and taking in named batches; all rows are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import changelog as cl
from ledgerlake.plans.change_batches import BATCH_COLUMNS, ChangeBatchLog, order_state
from ledgerlake.plans.incremental import IncrementalLoader
from ledgerlake.session import apply_session_defaults

EVENT_TYPES = ("event_seq long, order_id long, sale_date string, category string, quantity long, "
               "unit_price_cents long, unit_cost_cents long, discount_cents long, status string, changed_at string")


def event(seq, order, quantity=1):
    return (seq, order, "2024-03-01", " Toys ", quantity, 500, 300, 0, "completed", "2024-03-01T10:00:00Z")


def test_failing_pages_are_set_aside_and_never_read_again(spark, workdir):
    apply_session_defaults(spark)
    # Pages of two: (1, 2) clean, (4, 5) holds a quantity of 0, (7, 9) clean.
    rows = [event(1, 10), event(2, 11), event(4, 10, 0), event(5, 11, 5), event(7, 12), event(9, 10, 3)]
    events = spark.createDataFrame(rows[::-1], EVENT_TYPES)
    loader = IncrementalLoader(spark, workdir)
    assert loader.catch_up_past_defects(events, 2) == 3
    state = {r["order_id"]: (r["event_seq"], r["quantity"]) for r in loader.fact().collect()}
    assert state == {10: (9, 3), 11: (2, 1), 12: (7, 1)}
    assert {(r["event_seq"], r["reasons"]) for r in loader.set_aside().collect()} == {(4, "not_positive;"), (5, "")}
    runs = loader.runs().orderBy("run_no").collect()
    assert [(r["status"], r["cursor_before"], r["cursor_after"]) for r in runs] == [
        ("success", 0, 2), ("failed", 2, 5), ("success", 5, 9)]

    again = IncrementalLoader(spark, workdir)
    assert again.catch_up_past_defects(events, 2) == 0
    more = events.union(spark.createDataFrame([event(10, 11, 7)], EVENT_TYPES))
    assert again.catch_up_past_defects(more, 2) == 1
    assert again.fact().where("order_id = 11").first()["quantity"] == 7
    assert again.set_aside().count() == 2
    with pytest.raises(ValueError):
        again.catch_up_past_defects(more, 10_001)


def test_clean_log_gives_the_latest_images(spark, workdir):
    events = spark.createDataFrame([event(i, i % 7 + 1, i) for i in range(1, 40)], EVENT_TYPES)
    loader = IncrementalLoader(spark, workdir)
    loader.catch_up_past_defects(events, 5)
    assert sorted(loader.fact().collect()) == sorted(cl.latest_per_key(events).collect())


def change(arrival, batch, attempt, seq, order, quantity="1"):
    return (arrival, batch, attempt, seq, order, "2024-03-01", "Toys", quantity, "500", "300", "0", "completed",
            "2024-03-01T10:00:00Z")


def test_each_batch_is_appended_once(spark, workdir, monkeypatch):
    apply_session_defaults(spark)
    monkeypatch.setattr("ledgerlake.plans.change_batches.ARRIVALS_PER_PART", 2)
    types = "arrival_id long, batch_name string, attempt long, " + ", ".join(f"{c} string" for c in BATCH_COLUMNS[3:])
    rows = [
        change(1, "a", 1, "1", "10", "2.5"), change(2, "a", 1, "2", "11"),  # a fraction refuses the attempt
        change(3, "a", 2, "1.0", "10", "3.0"), change(4, "a", 2, "2", "11"),
        change(5, "a", 3, "1", "10", "9"),  # passes, but attempt 2 came first
        change(6, "b", 1, "5", "12"), change(7, "b", 1, "6", "12"), change(8, "b", 1, "6", "13"),  # not rising
        change(9, "c", 1, "2", "11", "8"), change(10, "c", 1, None, "11"),  # a missing value
        change(11, "A", 1, "2", "11", "4"),  # another name; ties with the earlier arrival
    ]
    batches = spark.createDataFrame(rows, types)
    log = ChangeBatchLog(spark, workdir)
    state = {r["order_id"]: (r["quantity"], r["batch_name"]) for r in order_state(log.load(batches)).collect()}
    assert state == {10: (3, "a"), 11: (1, "a")}
    record = {(r["batch_name"], r["attempt"]): (r["outcome"], r["broken"])
              for r in spark.read.parquet(log.deliveries).collect()}
    assert record == {("a", 1): ("failed", "not_a_whole_number;"), ("a", 2): ("appended", ""),
                      ("a", 3): ("repeated", ""), ("b", 1): ("failed", "sequence_not_rising;"),
                      ("c", 1): ("failed", "missing_value;"), ("A", 1): ("appended", "")}
    assert ChangeBatchLog(spark, workdir).load(batches).count() == 3
    assert spark.read.parquet(log.refused).where(F.col("batch_name") == "b").count() == 3


def test_a_load_that_stopped_before_its_record_is_completed(spark, workdir):
    apply_session_defaults(spark)
    types = "arrival_id long, batch_name string, attempt long, " + ", ".join(f"{c} string" for c in BATCH_COLUMNS[3:])
    batches = spark.createDataFrame([change(1, "a", 1, "1", "10"), change(2, "b", 1, "2", "11", "x")], types)
    stopped = ChangeBatchLog(spark, workdir)
    stopped.load(batches)
    # The same stored rows, but no deliveries on record.
    resumed = ChangeBatchLog(spark, workdir)
    resumed.deliveries = f"{workdir}/deliveries-again"
    assert resumed.load(batches).count() == 1
    assert spark.read.parquet(resumed.refused).count() == 1
    assert {tuple(r) for r in spark.read.parquet(resumed.deliveries).select("batch_name", "outcome").collect()} \
        == {("a", "appended"), ("b", "failed")}
