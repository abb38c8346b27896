"""Corrections of the daily summary, held against summaries computed anew; all rows are made up for these tests."""

import random
from collections import defaultdict

from ledgerlake.operators import changelog as cl
from ledgerlake.plans.change_batches import ChangeBatchLog, order_state
from ledgerlake.plans.summary_corrections import CHANGES, CorrectedSummary
from ledgerlake.session import apply_session_defaults

LOG_TYPES = ("arrival_id long, batch_name string, attempt long, event_seq long, order_id long, sale_date string, "
             "category string, quantity long, unit_price_cents long, unit_cost_cents long, discount_cents long, "
             "status string, changed_at string")


def made_up_log(seed):
    """Batches that overlap in sequence numbers, move orders between days and repeat images."""
    rng, rows = random.Random(seed), []
    for arrival in range(1, 161):
        rows.append((arrival, f"batch-{9 - (arrival - 1) // 20}", 1, rng.randint(1, 120), rng.choice([1, 1, 1, *range(2, 25)]),
                     f"2024-03-0{rng.randint(1, 3)}", rng.choice([" Toys ", "toys", "Books"]), rng.randint(1, 3), 500,
                     300, rng.choice([0, 50]), rng.choice(["completed", "completed", "pending", "cancelled"]),
                     "2024-03-01T10:00:00Z"))
    return rows


def as_dict(summary):
    return {(r["sale_date"], r["category"]): (r["orders"], r["revenue_cents"], r["cost_cents"], r["profit_cents"])
            for r in summary.collect()}


def test_corrections_lead_from_each_state_to_the_next(spark, workdir):
    apply_session_defaults(spark)
    rows = made_up_log(1)
    kept = CorrectedSummary(spark, workdir)
    # The first three batches come together, the others later on.
    found = kept.update(spark.createDataFrame(rows[:60], LOG_TYPES)).collect()
    assert as_dict(kept.summary()) == as_dict(cl.daily_summary(order_state(spark.createDataFrame(rows[:60], LOG_TYPES))))
    found += kept.update(spark.createDataFrame(rows, LOG_TYPES)).collect()
    assert kept.update(spark.createDataFrame(rows, LOG_TYPES)).count() == 0

    by_batch = defaultdict(dict)
    for r in found:
        by_batch[r["batch_name"]][r["sale_date"], r["category"]] = tuple(r[c] for c in CHANGES)
    before = {}
    for end in range(20, 161, 20):
        after = as_dict(cl.daily_summary(order_state(spark.createDataFrame(rows[:end], LOG_TYPES))))
        expected = {g: tuple(n - o for n, o in zip(after.get(g, (0,) * 4), before.get(g, (0,) * 4), strict=True))
                    for g in after.keys() | before.keys()}
        assert by_batch[rows[end - 1][1]] == {g: c for g, c in expected.items() if any(c)}
        before = after
    assert as_dict(kept.summary()) == before


def test_sample_tables(spark, tables, workdir):
    apply_session_defaults(spark)
    deliveries = spark.read.parquet(f"{tables}/sf0.01/change_batches.parquet")
    log = ChangeBatchLog(spark, f"{workdir}/log").load(deliveries)
    kept = CorrectedSummary(spark, f"{workdir}/summary")
    assert kept.update(log).count() > 0
    assert as_dict(kept.summary()) == as_dict(cl.daily_summary(order_state(log)))
    assert kept.update(ChangeBatchLog(spark, f"{workdir}/log").load(deliveries)).count() == 0
