import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import changelog as cl
from ledgerlake.plans.incremental import IncrementalLoader, RunFailed

SCHEMA = ("event_seq bigint, order_id bigint, sale_date string, category string, quantity bigint, "
          "unit_price_cents bigint, unit_cost_cents bigint, discount_cents bigint, status string, "
          "changed_at string")
INITIAL = [
    (1, 1, "2026-01-01", "Stationery", 2, 5000, 3000, 0, "completed"),
    (2, 2, "2026-01-01", "Computing", 1, 20000, 12000, 1000, "completed"),
    (3, 3, "2026-01-02", "Stationery", 3, 4000, 2500, 0, "pending"),
    (4, 4, "2026-01-02", "Stationery", 5, 1000, 600, 0, "completed"),
    (5, 5, "2026-01-03", "Computing", 1, 8000, 5000, 0, "cancelled"),
    (6, 6, "2026-01-03", "Computing", 2, 12000, 8000, 500, "completed"),
]
CHANGES = [
    (7, 2, "2026-01-01", "Computing", 2, 20000, 12000, 1000, "completed"),
    (8, 3, "2026-01-02", "Stationery", 3, 4000, 2500, 0, "completed"),
    (9, 4, "2026-01-02", "Stationery", 5, 1000, 600, 0, "cancelled"),
    (10, 7, "2026-01-04", "Computing", 1, 15000, 9000, 0, "completed"),
    (11, 8, "2026-01-01", "Stationery", 2, 2500, 1500, 0, "completed"),
]


def events(spark, rows):
    return spark.createDataFrame([r + ("2026-01-05T10:00:00Z",) for r in rows], SCHEMA)


def figures(loader):
    k = cl.state_kpis(loader.fact(), loader.cursor).first()
    return k.orders, k.completed_orders, k.revenue_cents, k.cost_cents, k.profit_cents, k.cursor


def test_load_change_and_replay(spark, workdir):
    loader = IncrementalLoader(spark, workdir)
    first = events(spark, INITIAL)
    out = loader.run(first, limit=100)
    assert (out["events_read"], out["orders_changed"]) == (6, 6)
    assert figures(loader) == (6, 4, 57500, 37000, 20500, 6)
    again = loader.run(first, limit=100)
    assert (again["events_read"], again["orders_changed"], again["cursor"]) == (0, 0, 6)
    log = events(spark, INITIAL + CHANGES)
    out = loader.run(log, limit=100)
    assert (out["events_read"], out["orders_changed"]) == (5, 5)
    assert figures(loader) == (8, 6, 104500, 65500, 39000, 11)
    replay = loader.run(log, limit=100, after=0)
    assert (replay["events_read"], replay["orders_changed"], replay["cursor"]) == (11, 0, 11)
    summary = {(str(r.sale_date), r.category): (r.orders, r.revenue_cents)
               for r in loader.summary().collect()}
    # The late sale of order 8 lands on its own date; the cancelled order 4 retracts.
    assert summary[("2026-01-01", "stationery")] == (2, 15000)
    assert ("2026-01-02", "stationery") in summary and summary[("2026-01-02", "stationery")][0] == 1
    with pytest.raises(RunFailed):
        loader.run(log, limit=100, after=12)


def test_one_batch_equals_two(spark, workdir):
    loader = IncrementalLoader(spark, workdir)
    out = loader.run(events(spark, INITIAL + CHANGES), limit=100)
    assert (out["events_read"], out["orders_changed"]) == (11, 8)
    assert figures(loader)[:3] == (8, 6, 104500)


def test_pages_of_two(spark, workdir):
    loader = IncrementalLoader(spark, workdir)
    log = events(spark, INITIAL)
    seen = []
    for _ in range(3):
        out = loader.run(log, limit=2)
        seen.append((out["events_read"], out["cursor"], out["top"] - out["cursor"]))
    assert seen == [(2, 2, 4), (2, 4, 2), (2, 6, 0)]
    runs = loader.runs().orderBy("run_no").select("backlog").collect()
    assert [r.backlog for r in runs] == [4, 2, 0]


@pytest.mark.parametrize("index, value", [(4, 0), (8, "shipped"), (2, "2026-99-01"),
                                          (7, 10**9 + 5)])
def test_rule_failure_changes_nothing(spark, workdir, index, value):
    loader = IncrementalLoader(spark, workdir)
    loader.run(events(spark, INITIAL), limit=100)
    bad = list(CHANGES[0])
    bad[index] = value
    with pytest.raises(RunFailed):
        loader.run(events(spark, INITIAL + [tuple(bad)]), limit=100)
    assert figures(loader) == (6, 4, 57500, 37000, 20500, 6)
    assert loader.runs().where(F.col("status") == "failed").count() == 1


def test_gate_counts_every_rule(spark):
    rows = INITIAL + [(6, 9, "2026-1-3", "  ", -1, 10, -5, 100, "Done")]
    log = spark.createDataFrame([r + ("2026-01-05T10:00:00",) for r in rows], SCHEMA)
    got = {r.rule: r.violations for r in cl.event_log_gate(log).collect()}
    assert len(got) == 12
    assert got["repeated_seq"] == 2 and got["timestamp_without_zone"] == 7
    for rule in ("not_positive", "negative_money", "status_outside_domain", "blank_category",
                 "invalid_sale_date"):
        assert got[rule] == 1, rule
    assert got["missing_value"] == 0


def test_versioned_upsert_is_idempotent_and_order_free(spark):
    log = events(spark, INITIAL + CHANGES)
    state = cl.latest_per_key(log.where("event_seq <= 6"))
    batch = cl.latest_per_key(log.where("event_seq >= 4"))
    merged = cl.versioned_upsert(state, batch)
    actions = {r.order_id: r.action for r in merged.collect()}
    assert actions == {1: "keep", 2: "update", 3: "update", 4: "update", 5: "keep", 6: "keep",
                       7: "insert", 8: "insert"}
    again = cl.versioned_upsert(merged.drop("action"), batch)
    assert {r.action for r in again.collect()} == {"keep"}
    parts = [cl.latest_per_key(log.where(f"event_seq >= {a} and event_seq <= {b}"))
             for a, b in ((9, 11), (4, 8))]
    step = state
    for p in parts:
        step = cl.versioned_upsert(step, p).drop("action")
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(step) == key(merged.drop("action"))


def test_normalize_label_handles_unicode_space(spark):
    df = spark.createDataFrame([(" Café & Tea\t",), (" BOOKS ",)], "raw string")
    got = [r.n for r in df.select(cl.normalize_label(F.col("raw")).alias("n")).collect()]
    assert got == ["café & tea", "books"]


def test_sequence_must_rise_in_arrival_order(spark):
    rows = [(1, 10, "a"), (2, 12, "a"), (3, 11, "a"), (4, 12, "a"), (1, 5, "b"), (2, 9, "b")]
    df = spark.createDataFrame(rows, "arrival int, event_seq bigint, batch string")
    bad = cl.sequence_order_violations(df, "arrival", ["batch"]).collect()
    assert sorted((r.batch, r.arrival) for r in bad) == [("a", 3), ("a", 4)]


def _log_with_defect(spark, n=23, bad_at=None):
    rows = []
    for seq in range(1, n + 1):
        status = "shipped" if seq == bad_at else ("completed" if seq % 4 else "cancelled")
        rows.append((seq * 2, seq % 5 + 1, "2026-01-%02d" % (seq % 28 + 1), " Cat ", seq % 3 + 1,
                     1000, 600, 0, status, "2026-01-01T00:00:00Z"))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("bad_at", [None, 2, 13])
def test_backfill_equals_page_by_page_runs(spark, workdir, bad_at):
    log = _log_with_defect(spark, bad_at=bad_at)
    loop = IncrementalLoader(spark, workdir + "/loop")
    loop.catch_up(log, limit=4)
    fill = IncrementalLoader(spark, workdir + "/fill")
    fill.backfill(log, limit=4)
    assert loop.cursor == fill.cursor
    def key(df):
        return [] if df is None else sorted(tuple(r) for r in df.collect())
    assert key(loop.fact()) == key(fill.fact())
    assert key(loop.summary()) == key(fill.summary())
    cols = ["run_no", "status", "events_read", "orders_changed", "cursor_before",
            "cursor_after", "backlog"]
    assert key(loop.runs().select(*cols)) == key(fill.runs().select(*cols))


def test_load_from_a_starting_cursor(spark, workdir):
    loader = IncrementalLoader(spark, workdir, initial_cursor=3)
    out = loader.run(events(spark, INITIAL), limit=100)
    assert (out["events_read"], out["cursor"]) == (3, 6)
    assert sorted(r.order_id for r in loader.fact().collect()) == [4, 5, 6]
