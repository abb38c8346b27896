"""Property tests: batching, order and layout never change results; rows are conserved."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.operators import changelog as cl
from ledgerlake.operators.fingerprint import content_fingerprint, sorted_digest_fingerprint
from ledgerlake.plans import delivery as dv

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = ("event_seq bigint, order_id bigint, sale_date string, category string, quantity bigint, "
          "unit_price_cents bigint, unit_cost_cents bigint, discount_cents bigint, status string, "
          "changed_at string")

event = st.tuples(st.integers(1, 6), st.integers(1, 9), st.sampled_from(["completed", "pending",
                                                                          "cancelled"]))


def _log(spark, items):
    rows = [(i + 1, order, "2026-01-0%d" % (1 + i % 9), " Cat ", qty, 100, 60, 0, status,
             "2026-01-01T00:00:00Z") for i, (order, qty, status) in enumerate(items)]
    return spark.createDataFrame(rows, SCHEMA)


@SETTINGS
@given(items=st.lists(event, min_size=1, max_size=25), cuts=st.lists(st.integers(1, 25),
                                                                      max_size=3),
       seed=st.integers(0, 1000))
def test_any_batching_and_order_gives_the_same_state(spark, items, cuts, seed):
    log = _log(spark, items)
    whole = sorted(tuple(r) for r in cl.latest_per_key(log).collect())
    bounds = sorted({0, len(items), *[c for c in cuts if c < len(items)]})
    parts = [log.where(f"event_seq > {a} AND event_seq <= {b}") for a, b in zip(bounds, bounds[1:])]
    random.Random(seed).shuffle(parts)
    state = None
    for p in parts:
        state = cl.versioned_upsert(state, cl.latest_per_key(p)).drop("action")
    assert sorted(tuple(r) for r in state.collect()) == whole


text = st.one_of(st.none(), st.sampled_from(["1", "0", "2.5", "-3", "abc", "inf", "", "7",
                                             "1e3", ".5", "12,50"]))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["ORD1", "ORD2", "ORD3", None, "XX9"]),
                               st.sampled_from(["2025-01-01", "2025-2-30", "2025-3-7", None]),
                               text, text, text, st.sampled_from([" Web", "app", None]),
                               text), min_size=1, max_size=30))
def test_every_row_is_duplicate_rejected_or_valid(spark, rows):
    raw = spark.createDataFrame([(i, d, v, q, dist, ch, "north", "1", lab)
                                 for i, d, v, q, dist, ch, lab in rows],
                                ", ".join(f"{c} string" for c in dv.RAW_COLUMNS))
    tagged = dv.tag_rows(raw)
    p = dv.quality_profile(raw, tagged).first()
    assert p.raw_rows == len(rows) == p.duplicate_rows + p.rejected_rows + p.valid_rows
    assert dv.clean_rows(tagged).count() == p.valid_rows
    assert dv.quarantine_rows(tagged).count() == p.rejected_rows


@SETTINGS
@given(values=st.lists(st.tuples(st.integers(-5, 5), st.text(max_size=4)), min_size=0,
                       max_size=30), parts=st.integers(1, 5))
def test_fingerprints_ignore_layout(spark, values, parts):
    df = spark.createDataFrame(values, "a bigint, b string")
    shuffled = df.repartition(parts).orderBy("b")
    assert content_fingerprint(df).first() == content_fingerprint(shuffled).first()
    assert sorted_digest_fingerprint(df) == sorted_digest_fingerprint(shuffled)
    if values:
        changed = df.limit(len(values) - 1).unionByName(
            spark.createDataFrame([(99, "changed")], "a bigint, b string"))
        assert content_fingerprint(changed).first()["fingerprint"] != \
            content_fingerprint(df).first()["fingerprint"]


def test_order_statistics_when_one_value_outgrows_the_collect_limit(spark):
    from ledgerlake.operators.stats import order_statistics
    values = sorted([d for d in range(7) for _ in range(400)] + [2.5] * 3 + [9.0])
    frame = spark.createDataFrame([("x", float(v)) for v in values], "g string, v double")
    ranks = [0, 1, 399, 400, 1199, 1200, 1202, 1203, 1500, 2799, len(values) - 1]
    got = order_statistics(frame, {"x": ranks}, max_collect=100)
    assert got == {("x", k): values[k] for k in ranks}
