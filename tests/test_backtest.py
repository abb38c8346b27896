import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import backtest, delay_model
from ledgerlake.plans.delivery import CATEGORICAL

SCHEMA = "order_id string, order_date date, order_value double, quantity int, distance_km double, channel string, " \
         "region string, late int"


@pytest.fixture(scope="module")
def clean(spark):
    """Made-up orders of four quarters; the last quarter knows a channel of its own."""
    rng = np.random.default_rng(11)
    rows = []
    for n in range(1800):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=n // 5)
        distance = None if n % 19 == 0 else float(rng.gamma(2, 20))
        channel = "kiosk" if day.month > 10 and n % 4 == 0 else [None, "web", "store"][n % 3]
        late = int(rng.random() < 1 / (1 + np.exp(2 - (distance or 40) / 25)))
        rows.append((f"ORD{n}", day, None if n % 23 == 0 else float(rng.lognormal(4, 1)), int(rng.integers(1, 6)), distance,
                     channel, ["north", "south"][n % 2], late))
    return spark.createDataFrame(rows, SCHEMA).checkpoint()


def test_each_quarter_equals_a_fit_of_its_own(spark, clean):
    rows = backtest.backtest_rows(clean).checkpoint()
    sizes = backtest.trainable_quarters(rows)
    assert [backtest.quarter_name(q) for q in sizes] == ["2024-Q2", "2024-Q3", "2024-Q4"]
    models = backtest.fit_quarters(rows, sizes)
    for quarter, size in sizes.items():
        train = rows.where(F.date_add("order_date", 7) < F.lit(dt.date(quarter // 4, quarter % 4 * 3 + 1, 1)))
        assert train.count() == size
        params = delay_model.fit_features(train)
        own = models.ranges[quarter]
        for feature, (low, high) in params.bounds.items():
            assert own.loc[feature].tolist() == pytest.approx([low, high, params.medians[feature]], rel=1e-12)
        # The exact solution by plain Newton steps over the separately fitted matrix.
        matrix = delay_model.apply_features(train, params, ["late"]).toPandas()
        x, y = matrix.drop(columns="late").to_numpy(), matrix["late"].to_numpy()
        x = np.column_stack([x, np.ones(len(x))])
        ridge, w = np.append(np.ones(x.shape[1] - 1), 0), np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ w))
            w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        names = [*delay_model.FEATURES, *[f"missing_{f}" for f in delay_model.FEATURES],
                 *[f"{c}_{v}" for c in CATEGORICAL for v in models.categories[c]], "intercept"]
        got = dict(zip(names, models.weights[quarter], strict=True))
        for name, weight in zip([*params.columns(), "intercept"], w, strict=True):
            assert got.pop(name) == pytest.approx(weight, abs=1e-6)
        assert all(abs(weight) < 1e-9 for weight in got.values())


def test_later_orders_change_no_earlier_quarter(clean):
    def early(df):
        return sorted(tuple(r) for r in backtest.delivery_backtest(df).where("quarter < '2024-Q4'").collect())

    changed = clean.withColumn("late", F.when(F.col("order_date") >= "2024-10-01", 1 - F.col("late")).otherwise(F.col("late"))) \
        .withColumn("order_value", F.when(F.col("order_date") >= "2024-10-01", F.lit(1e9)).otherwise(F.col("order_value")))
    before, after = early(clean), early(changed)
    assert [r[:2] for r in before] == [(q, m) for q in ("2024-Q2", "2024-Q3") for m in ("baseline", "logistic")]
    for was, now in zip(before, after, strict=True):
        assert was[:5] == now[:5] and was[5:] == pytest.approx(now[5:], abs=1e-9)


def test_fits_take_few_passes(clean):
    rows = backtest.backtest_rows(clean).checkpoint()
    sizes = backtest.trainable_quarters(rows)
    models = backtest.fit_quarters(rows, sizes)
    assert models.fit_weights(rows, sizes) <= 15


def test_too_little_history_gives_no_rows(clean):
    assert backtest.delivery_backtest(clean.where("order_date < '2024-02-01'")).count() == 0
    assert backtest.delivery_backtest(clean.limit(0)).count() == 0
