import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.stats import consecutive_numbers, interpolated_quantiles, \
    order_statistics
from ledgerlake.plans import delay_model as dm
from ledgerlake.plans import delivery as dv

COLS = ", ".join(f"{c} string" for c in dv.RAW_COLUMNS)


def raw_rows(days=240, per_day=5, start=dt.date(2025, 1, 1)):
    rows, n = [], 0
    rnd = random.Random(7)
    for d in range(days):
        for _ in range(per_day):
            n += 1
            dist = rnd.uniform(1, 1200)
            rows.append((f"ORD{n:012d}", str(start + dt.timedelta(days=d)),
                         f"{rnd.uniform(20, 900):.2f}", str(rnd.randint(1, 9)), f"{dist:.1f}",
                         rnd.choice([" WEB ", "app", "Stóre"]), rnd.choice(["north", "south"]),
                         "3", "1" if dist > 600 else "0"))
    return rows


def test_split_counts_match_the_calendar(spark):
    clean = dv.clean_rows(dv.tag_rows(spark.createDataFrame(raw_rows(), COLS)))
    cut = dv.temporal_cutoffs(clean).first()
    assert (cut.distinct_days, str(cut.validation_cut), str(cut.test_cut)) == \
        (240, "2025-05-25", "2025-07-12")
    split = dv.temporal_split(clean)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 685, "validation": 205, "test": 240, "embargo": 70}


def test_quarantine_reasons_and_profile(spark):
    good = raw_rows(days=61, per_day=1)
    bad = [("ORD9", "2025-01-01", "10", "-2", "1", "web", "north", "1", "1"),
           ("ORD10", "2025-01-01", "10", "0", "1", "web", "north", "1", "1"),
           ("ORD11", "2025-01-01", "-5", "1", "1", "web", "north", "1", "1"),
           ("ORD12", "not-a-date", "10", "1", "1", "web", "north", "1", "1"),
           ("ORD13", "2025-01-01", "10", "1", "1", "web", "north", "1", None),
           ("ORD14", "2025-01-01", "10", "1", "-5.0", "web", "north", "1", "1"),
           ("ORD15", "2025-02-30", "inf", "2.5", "n/a", "web", "north", "1", "yes"),
           ("ORD16", "2025-3-7", "12,50", "3.0", "5", " Wéb ", None, "1", "0")]
    conflict = [("ORD20", "2025-01-01", "10", "1", "1", "web", "north", "1", "1"),
                ("ORD20", "2025-01-01", "10", "2", "1", "web", "north", "1", "1")]
    rows = good + bad + conflict + [good[0]]
    raw = spark.createDataFrame(rows, COLS)
    tagged = dv.tag_rows(raw)
    reasons = {r.order_id: r.reasons for r in dv.quarantine_rows(tagged).collect()}
    assert reasons["ORD9"] == "invalid_quantity;"
    assert reasons["ORD10"] == "invalid_quantity;"
    assert reasons["ORD11"] == "invalid_value;"
    assert reasons["ORD12"] == "invalid_date;"
    assert reasons["ORD13"] == "invalid_label;"
    assert reasons["ORD14"] == "invalid_distance;"
    assert reasons["ORD15"] == ("invalid_date;value_not_finite;distance_not_numeric;"
                                "label_not_numeric;invalid_quantity;invalid_label;")
    assert reasons["ORD16"] == "value_not_numeric;"
    assert reasons["ORD20"] == "conflicting_id;"
    p = dv.quality_profile(raw, tagged).first()
    assert p.raw_rows == p.duplicate_rows + p.rejected_rows + p.valid_rows
    assert (p.duplicate_rows, p.rejected_rows) == (1, 10)
    clean = {r.order_id: r for r in dv.clean_rows(dv.tag_rows(raw.where(
        "order_id != 'ORD16'").unionByName(spark.createDataFrame(
            [("ORD16", "2025-3-7", "12.50", "3.0", "5", " Wéb ", None, "1", "0")], COLS))))
        .collect()}
    assert (str(clean["ORD16"].order_date), clean["ORD16"].quantity, clean["ORD16"].channel,
            clean["ORD16"].region) == ("2025-03-07", 3, "web", None)


def test_conflicting_null_ids(spark):
    rows = [(None, "2025-01-01", "1", "1", "1", "a", "b", "1", "1"),
            (None, "2025-01-02", "1", "1", "1", "a", "b", "1", "1")]
    deduped = spark.createDataFrame(rows, COLS).dropDuplicates()
    got = dv.conflicting_ids(deduped).collect()
    assert [(r.order_id, r.versions) for r in got] == [(None, 2)]


def test_order_statistics_match_numpy(spark):
    rnd = np.random.default_rng(3)
    values = np.concatenate([rnd.normal(size=3000), np.repeat(1.5, 200), [1e12, -1e12]])
    df = spark.createDataFrame([("x", float(v)) for v in values] + [("x", None)], "g string, v double")
    got, _ = interpolated_quantiles(df, {"x": [0.01, 0.5, 0.99]})
    for q in (0.01, 0.5, 0.99):
        assert got[("x", q)] == pytest.approx(np.quantile(values, q), rel=1e-12, abs=1e-12)
    # Force the bracketing path with a tiny collect limit.
    ranks = [0, 7, 1600, 3201]
    stats = order_statistics(df, {"x": ranks}, max_collect=50, accuracy=100)
    ordered = np.sort(values)
    assert [stats[("x", k)] for k in ranks] == [ordered[k] for k in ranks]


def test_consecutive_numbers(spark, monkeypatch):
    from ledgerlake.operators import stats
    monkeypatch.setattr(stats, "ROWS_PER_RANGE", 100)
    df = spark.createDataFrame([(int(v),) for v in random.Random(1).sample(range(10**9), 1000)],
                               "k bigint")
    got = sorted((r.k, r.position) for r in consecutive_numbers(df, "k", start=11).collect())
    assert [p for _, p in got] == list(range(11, 1011))


def test_metrics_and_exact_auc(spark):
    scores = spark.createDataFrame(
        [("m", "s", 0, 0.1), ("m", "s", 0, 0.8), ("m", "s", 1, 0.7), ("m", "s", 1, 0.3)],
        "model string, split string, late int, probability double")
    c = dm.confusion_matrix(scores).first()
    assert (c.tn, c.fp, c.fn, c.tp) == (1, 1, 1, 1)
    m = dm.classification_metrics(dm.confusion_matrix(scores)).first()
    assert m.accuracy == 0.5 and m.recall == 0.5
    rnd = random.Random(5)
    data = [("m", "s", rnd.randint(0, 1), round(rnd.random(), 2)) for _ in range(3000)]
    df = spark.createDataFrame(data, "model string, split string, late int, probability double")
    pos = [p for *_, y, p in data if y == 1]
    neg = [p for *_, y, p in data if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert dm.exact_auc(df, ["model", "split"], buckets=16).first().auc == pytest.approx(brute)
    single = spark.createDataFrame([("m", "s", 1, 0.4)], df.schema)
    assert dm.exact_auc(single, ["model", "split"]).first().auc is None


def test_fit_uses_train_only_and_outputs_are_finite(spark):
    clean = dv.clean_rows(dv.tag_rows(spark.createDataFrame(raw_rows(), COLS)))
    split = dv.temporal_split(clean)
    derived = dv.derive_features(clean).join(split.select("order_id", "split", "late"),
                                             "order_id")
    train = derived.where("split = 'train'")
    params = dm.fit_features(train)
    # Extreme values outside train change nothing fitted and still give finite inputs.
    extreme = derived.withColumn("order_value", F.when(F.col("split") == "test", F.lit(1e12))
                                 .otherwise(F.col("order_value")))
    refit = dm.fit_features(extreme.where("split = 'train'"))
    assert refit.bounds == params.bounds and refit.medians == params.medians
    assert refit.categories == params.categories and refit.gaps == params.gaps
    # Sums of doubles may differ in the last bits with the summation order.
    assert refit.centre == pytest.approx(params.centre, rel=1e-12)
    assert refit.scale == pytest.approx(params.scale, rel=1e-12)
    matrix = dm.apply_features(extreme, params, ["order_id", "split", "late"])
    row = matrix.agg(*[F.max(F.abs(c)).alias(c) for c in params.columns()]).first()
    assert all(np.isfinite(v) for v in row)
    assert params.categories["channel"] == ["app", "store", "web"]
    model, n = dm.train_classifier(matrix, params)
    assert n == 685 and model.coefficients.size == len(params.columns())


def test_logistic_regression_matches_newton_solution(spark):
    clean = dv.clean_rows(dv.tag_rows(spark.createDataFrame(raw_rows(), COLS)))
    split = dv.temporal_split(clean)
    derived = dv.derive_features(clean).join(split.select("order_id", "split", "late"),
                                             "order_id")
    params = dm.fit_features(derived.where("split = 'train'"))
    matrix = dm.apply_features(derived, params, ["order_id", "split", "late"])
    model, _ = dm.train_classifier(matrix, params)
    train = matrix.where("split = 'train'").toPandas()
    x = np.column_stack([train[params.columns()].to_numpy(), np.ones(len(train))])
    y = train["late"].to_numpy(dtype=float)
    # Newton's method on 1/2 |w|^2 + sum of log-losses (intercept unpenalised).
    beta = np.zeros(x.shape[1])
    penalty = np.ones(x.shape[1])
    penalty[-1] = 0.0
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-x @ beta))
        grad = x.T @ (p - y) + penalty * beta
        hess = x.T @ (x * (p * (1 - p))[:, None]) + np.diag(penalty)
        beta -= np.linalg.solve(hess, grad)
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert np.allclose(got, beta, rtol=1e-4, atol=1e-6)


def test_value_per_item_follows_ieee_division(spark):
    orders = spark.createDataFrame(
        [("NEW1", "2025-01-01", "10", "0", "5", "web", "north"),
         ("NEW2", "2025-01-01", "0", "0", "5", "web", "north"),
         ("NEW3", "2025-01-01", "12", "3", "5", "web", "north"),
         ("NEW4", "2025-01-01", None, "3", "5", "web", "north")],
        ", ".join(f"{c} string" for c in dv.NEW_COLUMNS))
    got = {r.order_id: r.value_per_item
           for r in dv.derive_features(dv.coerce_new_orders(orders)).collect()}
    assert got == {"NEW1": float("inf"), "NEW2": None, "NEW3": 4.0, "NEW4": None}
