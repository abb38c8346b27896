"""Backtest of the late-delivery model: refit at the start of every quarter, tested on that quarter.

The training sets are nested: an order that one quarter may learn from serves all
later quarters too. Every order therefore carries the first quarter that may
use it, and all quarters are fitted side by side. Quantiles come from counts per
value range and quarter, and the models from Newton's method, in which each pass
over the orders adds up one small matrix per quarter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans import delay_model as dm
from ledgerlake.plans.delivery import (CATEGORICAL, FEATURES, LABEL_HORIZON_DAYS, MIN_DISTINCT_DAYS, clean_rows,
                                       derive_features, tag_rows)
from ledgerlake.session import table_job, with_known_size
from ledgerlake.sources.tables import read_table

#: Values of one feature that a task puts in order.
VALUES_PER_RANGE = 1_000_000
MOST_PASSES = 30
TOLERANCE = 1e-10


def quarter_number(date: Column) -> Column:
    """Quarters since the year 0, so that the next quarter has the next number."""
    return (F.year(date) * 4 + F.quarter(date) - 1).cast("int")


def quarter_name(number: int) -> str:
    return f"{number // 4:04d}-Q{number % 4 + 1}"


def backtest_rows(clean: DataFrame) -> DataFrame:
    """Model inputs of every clean order with ``tested``, its quarter, and ``usable``, the first that may train on it.

    An order may train a quarter whose first day comes after its label is known.
    """
    known = F.date_add("order_date", LABEL_HORIZON_DAYS)
    dates = clean.select("order_id", "order_date", "late", quarter_number(F.col("order_date")).alias("tested"),
                         (quarter_number(known) + 1).alias("usable"))
    return derive_features(clean).join(dates, "order_id")


def trainable_quarters(rows: DataFrame) -> dict[int, int]:
    """Every quarter with orders and a sufficient training set, with the size of that set."""
    days = rows.groupBy("order_date", "tested", "usable").agg(
        F.count(F.lit(1)).alias("n"), F.sum("late").alias("late")).toPandas()  # one row per calendar day
    found = {}
    for quarter in sorted(set(days["tested"])):
        train = days[days["usable"] <= quarter]
        if train["order_date"].nunique() >= MIN_DISTINCT_DAYS and 0 < train["late"].sum() < train["n"].sum():
            found[int(quarter)] = int(train["n"].sum())
    return found


def nested_order_statistics(values: DataFrame, wanted: DataFrame, quarters: list[int]) -> DataFrame:
    """Exact order statistics of nested sets: ``(feature, quarter, rank, value)``.

    ``values`` has ``feature``, ``usable`` and ``v``; a row of ``wanted`` asks for
    the zero-based ``rank`` among the values of ``feature`` whose ``usable`` is at
    most ``quarter``. The counted values are range partitioned. Counts per range
    tell in which one an answer lies, and running counts inside a range find it,
    so no task orders more than about ``VALUES_PER_RANGE`` values.
    """
    counted = values.groupBy("feature", "usable", "v").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ranged = counted.repartitionByRange(counted.count() // VALUES_PER_RANGE + 1, "feature", "v").checkpoint() \
        .withColumn("range", F.spark_partition_id())

    sizes = ranged.groupBy("feature", "range", "usable").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("feature", "quarter").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = with_known_size(sizes, "range-counts").withColumn("quarter", F.explode(F.array(*map(F.lit, quarters)))) \
        .where("usable <= quarter").groupBy("feature", "quarter", "range").agg(F.sum("n").alias("held")) \
        .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    asked = wanted.join(held, ["feature", "quarter"]).withColumn("left", F.col("rank") - F.col("before")) \
        .where("left >= 0 AND left < held").select("feature", "quarter", "rank", "range", "left")

    rising = Window.partitionBy("feature", "range").orderBy("v", "usable").rowsBetween(Window.unboundedPreceding, 0)
    upto = [F.struct(F.lit(q).alias("quarter"), F.sum(F.when(F.col("usable") <= q, F.col("n")).otherwise(0)).over(rising)
                     .alias("upto")) for q in quarters]
    reached = ranged.withColumn("running", F.array(*upto)).withColumn("x", F.explode("running")) \
        .select("feature", "range", "usable", "v", "n", "x.*").where("usable <= quarter")
    return reached.join(with_known_size(asked, "asked-ranks"), ["feature", "range", "quarter"]) \
        .where("left < upto AND left >= upto - n").select("feature", "quarter", "rank", F.col("v").alias("value"))


def fit_ranges(rows: DataFrame, quarters: dict[int, int]) -> dict[int, pd.DataFrame]:
    """Per quarter the ``lower`` and ``upper`` bound and ``median`` of every feature over its training set."""
    spark = rows.sparkSession
    values = rows.select("usable", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("v")) for f in FEATURES])).alias("x")) \
        .select("usable", "x.*").where("v IS NOT NULL").checkpoint()
    counts = values.groupBy("feature", "usable").count().toPandas()  # one row per feature and quarter
    asked, plan = set(), []
    for quarter in quarters:
        for feature in FEATURES:
            n = int(counts[(counts["feature"] == feature) & (counts["usable"] <= quarter)]["count"].sum())
            if not n:
                raise dm.FitFailed(f"feature {feature} has no value before {quarter_name(quarter)}")
            for name, share in (("lower", dm.LOWER_Q), ("upper", dm.UPPER_Q), ("median", 0.5)):
                low = int(share * (n - 1))
                high = min(low + 1, n - 1)
                plan.append((quarter, feature, name, low, high, share * (n - 1) - low))
                asked |= {(feature, quarter, low), (feature, quarter, high)}
    wanted = spark.createDataFrame(sorted(asked), "feature string, quarter int, rank long")
    found = {(r.feature, r.quarter, r.rank): r.value for r in nested_order_statistics(values, wanted, list(quarters)).collect()}
    fitted = {q: pd.DataFrame(index=FEATURES, columns=["lower", "upper", "median"], dtype=float) for q in quarters}
    for quarter, feature, name, low, high, part in plan:
        a, b = found[(feature, quarter, low)], found[(feature, quarter, high)]
        own = fitted[quarter].loc[feature]
        if name == "median":  # of the clipped values: the middle ones, clipped
            a, b = (min(max(x, own["lower"]), own["upper"]) for x in (a, b))
        fitted[quarter].loc[feature, name] = a if part == 0 else a + (b - a) * part
    return fitted


def _add_up(rows: DataFrame, quarters: list[int], work: Callable[[pd.DataFrame, int], np.ndarray]) -> dict[int, np.ndarray]:
    """The sum of ``work(orders, quarter)`` over each quarter's training set."""

    def partial(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in source:
            for quarter in quarters:
                train = frame[frame["usable"] <= quarter]
                if len(train):
                    sums[quarter] = sums.get(quarter, 0) + work(train, quarter)
        yield pd.DataFrame([(q, i, float(x)) for q, own in sums.items() for i, x in enumerate(own)],
                           columns=["quarter", "place", "x"])

    total = rows.mapInPandas(partial, "quarter int, place int, x double") \
        .groupBy("quarter", "place").agg(F.sum("x").alias("x")).toPandas().sort_values(["quarter", "place"])
    return {int(q): own["x"].to_numpy() for q, own in total.groupby("quarter")}


class QuarterModels:
    """Feature transformation and logistic regression of every quarter.

    All quarters use one list of columns. A gap flag or category that a training
    set lacks is zero throughout it, and the penalty keeps its weight at zero.
    """

    def __init__(self, ranges: dict[int, pd.DataFrame], categories: dict[str, list[str]]) -> None:
        self.ranges, self.categories = ranges, categories
        self.centre: dict[int, np.ndarray] = {q: np.zeros(2 * len(FEATURES)) for q in ranges}
        self.scale: dict[int, np.ndarray] = {q: np.ones(2 * len(FEATURES)) for q in ranges}
        self.weights: dict[int, np.ndarray] = {}

    def numbers(self, frame: pd.DataFrame, quarter: int) -> np.ndarray:
        """Clipped and filled features, then flags of the gaps, both centred and scaled."""
        raw = frame[FEATURES].to_numpy(dtype=float)
        gaps = np.isnan(raw)
        own = self.ranges[quarter]
        filled = np.where(gaps, own["median"].to_numpy(), np.clip(raw, own["lower"].to_numpy(), own["upper"].to_numpy()))
        return (np.hstack([filled, gaps]) - self.centre[quarter]) / self.scale[quarter]

    def inputs(self, frame: pd.DataFrame, quarter: int) -> np.ndarray:
        """The model's columns and a last one for the intercept."""
        hot = [(frame[c].fillna("unknown") == value).to_numpy(dtype=float)[:, None]
               for c, values in self.categories.items() for value in values]
        return np.hstack([self.numbers(frame, quarter), *hot, np.ones((len(frame), 1))])

    def probabilities(self, frame: pd.DataFrame, quarter: int) -> np.ndarray:
        return 0.5 * (1 + np.tanh(0.5 * (self.inputs(frame, quarter) @ self.weights[quarter])))

    def fit_scales(self, rows: DataFrame, sizes: dict[int, int]) -> None:
        """Centre and scale every number by its mean and population standard deviation in the training set."""
        for quarter, own in self.ranges.items():  # sums around the median lose no digits
            self.centre[quarter] = np.append(own["median"].to_numpy(), np.zeros(len(FEATURES)))
        sums = _add_up(rows, list(sizes), lambda train, q: (
            lambda x: np.append(x.sum(axis=0), (x * x).sum(axis=0)))(self.numbers(train, q)))
        for quarter, total in sums.items():
            mean, square = np.split(total / sizes[quarter], 2)
            spread = np.sqrt(np.maximum(square - mean * mean, 0))
            self.centre[quarter] = self.centre[quarter] + mean
            self.scale[quarter] = np.where(spread > 1e-12 * (1 + np.abs(mean)), spread, 1.0)

    def fit_weights(self, rows: DataFrame, sizes: dict[int, int]) -> int:
        """Minimise half the squared weights plus the log-losses by Newton's method; returns the passes made.

        The intercept is not penalised. A step that does not lower the objective is halved.
        """
        columns = 2 * len(FEATURES) + sum(map(len, self.categories.values())) + 1
        penalty = np.append(np.ones(columns - 1), 0.0)
        trial = {q: np.zeros(columns) for q in sizes}
        best: dict[int, tuple[float, np.ndarray, np.ndarray]] = {}

        def derivatives(train: pd.DataFrame, quarter: int) -> np.ndarray:
            x, late = self.inputs(train, quarter), train["late"].to_numpy(dtype=float)
            odds = x @ trial[quarter]
            chance = 0.5 * (1 + np.tanh(0.5 * odds))
            loss = (np.logaddexp(0, odds) - late * odds).sum()
            curve = (x * (chance * (1 - chance))[:, None]).T @ x
            return np.concatenate([[loss], x.T @ (chance - late), curve.ravel()])

        for passes in range(1, MOST_PASSES + 1):
            for quarter, total in _add_up(rows, list(trial), derivatives).items():
                at = trial[quarter]
                loss = total[0] + 0.5 * (penalty * at * at).sum()
                if quarter in best and loss > best[quarter][0] * (1 + 1e-12):
                    before, start, step = best[quarter]
                    best[quarter] = before, start, step / 2
                else:
                    slope = total[1:columns + 1] + penalty * at
                    curve = total[columns + 1:].reshape(columns, columns) + np.diag(penalty)
                    best[quarter] = loss, at, np.linalg.solve(curve, slope)
                _, start, step = best[quarter]
                trial[quarter] = start - step
                if np.abs(step).max() < TOLERANCE * (1 + np.abs(start).max()):
                    self.weights[quarter] = trial.pop(quarter)
            if not trial:
                return passes
        raise dm.FitFailed(f"no solution after {MOST_PASSES} passes for {[quarter_name(q) for q in trial]}")


def fit_quarters(rows: DataFrame, sizes: dict[int, int]) -> QuarterModels:
    """Fit everything that the quarters in ``sizes`` need, each from its own training set alone."""
    # Distinct values of two short lists; those that only later orders have get no weight.
    seen = {c: rows.select(F.coalesce(c, F.lit("unknown")).alias("v")).distinct().toPandas()["v"] for c in CATEGORICAL}
    models = QuarterModels(fit_ranges(rows, sizes), {c: sorted(values) for c, values in seen.items()})
    models.fit_scales(rows, sizes)
    models.fit_weights(rows, sizes)
    return models


def delivery_backtest(clean: DataFrame) -> DataFrame:
    """Figures of the refitted model and of the training set's share of late orders, per quarter.

    Quarters without orders, with fewer than 60 training days or with a single
    label in training are left out.
    """
    spark = clean.sparkSession
    schema = "quarter string, model string, train_rows long, rows long, positives long, accuracy double, " \
             "balanced_accuracy double, precision double, recall double, f1 double, auc double"
    rows = backtest_rows(clean).checkpoint()
    sizes = trainable_quarters(rows)
    if not sizes:
        return spark.createDataFrame([], schema)
    models = fit_quarters(rows, sizes)
    late = _add_up(rows, list(sizes), lambda train, _: np.array([train["late"].sum()]))

    def score(source: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in source:
            for quarter, own in frame.groupby("tested"):
                if quarter in sizes:
                    for model, chance in (("logistic", models.probabilities(own, quarter)),
                                          ("baseline", late[quarter][0] / sizes[quarter])):
                        yield pd.DataFrame({"model": model, "split": quarter_name(quarter), "late": own["late"],
                                            "probability": chance})

    scores = rows.mapInPandas(score, "model string, split string, late int, probability double").checkpoint()
    trained = spark.createDataFrame([(quarter_name(q), n) for q, n in sizes.items()], "split string, train_rows long")
    return dm.evaluation_table(scores).join(trained, "split").withColumnRenamed("split", "quarter") \
        .select(*[part.split()[0] for part in schema.split(", ")])


@table_job
def delivery_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest the late-delivery model over all quarters of the raw delivery orders."""
    return delivery_backtest(clean_rows(tag_rows(read_table(spark, tables_dir, "delivery_orders_raw"))))
