"""Late-delivery model: train-only feature fitting, logistic regression, evaluation.

Every fitted number (clipping bounds, medians, gap indicators, centre and
scale, category lists) comes from the training split only. The fitted
transformation is a pyspark.ml Transformer saved in one PipelineModel with
the classifier, so scoring reloads exactly what was evaluated.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.stats import interpolated_quantiles
from ledgerlake.plans.delivery import CATEGORICAL, FEATURES

LOWER_Q, UPPER_Q = 0.01, 0.99
THRESHOLD = 0.5


class FitFailed(ValueError):
    """A feature cannot be fitted (no non-null training value)."""


@dataclass
class FeatureParams:
    bounds: dict = field(default_factory=dict)       # feature -> [lower, upper]
    medians: dict = field(default_factory=dict)      # feature -> median of clipped values
    gaps: dict = field(default_factory=dict)         # feature -> train had nulls
    centre: dict = field(default_factory=dict)       # model column -> mean
    scale: dict = field(default_factory=dict)        # model column -> population std or 1
    categories: dict = field(default_factory=dict)   # categorical -> sorted list

    def numeric_columns(self) -> list[str]:
        return FEATURES + [f"missing_{f}" for f in FEATURES if self.gaps.get(f)]

    def onehot_columns(self) -> list[str]:
        return [f"{c}_{v}" for c in CATEGORICAL for v in self.categories[c]]

    def columns(self) -> list[str]:
        return self.numeric_columns() + self.onehot_columns()

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureParams":
        return cls(**json.loads(text))


def _long_values(train: DataFrame) -> DataFrame:
    """(g = feature name, v = value) rows of the numeric features."""
    pairs = F.array(*[F.struct(F.lit(f).alias("g"), F.col(f).cast("double").alias("v"))
                      for f in FEATURES])
    return train.select(F.explode(pairs).alias("x")).select("x.g", "x.v")


def _clip(x: float, lo: float, hi: float) -> float:
    return min(max(x, lo), hi)


def fit_numeric(train: DataFrame) -> tuple[dict, dict, dict]:
    """Bounds, clipped medians and gap flags of every feature, in three Spark passes.

    One aggregate counts values and gaps; one exact order-statistics run
    (sharing its passes across features) gives the 1% and 99% quantiles and
    the middle values. Clipping is monotone, so the clipped median is the raw
    middle order statistic clipped afterwards.
    """
    counts = train.agg(*[F.count(F.col(f)).alias(f"n_{f}") for f in FEATURES],
                       F.count(F.lit(1)).alias("rows")).first()
    sizes = {f: counts[f"n_{f}"] for f in FEATURES}
    for f, m in sizes.items():
        if m == 0:
            raise FitFailed(f"feature {f} has no non-null training value")
    middle = {f: sorted({(m - 1) // 2, m // 2}) for f, m in sizes.items()}
    probs = {f: [LOWER_Q, UPPER_Q] for f in FEATURES}
    q, stats = interpolated_quantiles(_long_values(train), probs, counts=sizes,
                                      extra_ranks=middle)
    bounds = {f: [q[(f, LOWER_Q)], q[(f, UPPER_Q)]] for f in FEATURES}
    medians, gaps = {}, {}
    for f in FEATURES:
        lo, hi = bounds[f]
        mids = [_clip(float(stats[(f, k)]), lo, hi) for k in middle[f]]
        medians[f] = sum(mids) / len(mids)
        gaps[f] = sizes[f] < counts["rows"]
    return bounds, medians, gaps


def fit_bounds(train: DataFrame) -> dict:
    """Exact 1% and 99% quantiles of each feature over the training rows."""
    return fit_numeric(train)[0]


def fit_categories(train: DataFrame) -> dict:
    """Sorted distinct values of each categorical feature (null read as 'unknown')."""
    out = {}
    for c in CATEGORICAL:
        values = train.select(F.coalesce(F.col(c), F.lit("unknown")).alias("v")).distinct().collect()
        out[c] = sorted(r["v"] for r in values)
    return out


def _imputed(params: FeatureParams) -> dict:
    """Column expressions: clip, then impute; indicators from the raw null."""
    cols = {}
    for f in FEATURES:
        lo, hi = params.bounds[f]
        x = F.col(f).cast("double")
        clipped = F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))
        cols[f] = F.coalesce(clipped, F.lit(params.medians[f]))
        if params.gaps.get(f):
            cols[f"missing_{f}"] = F.when(x.isNull(), 1.0).otherwise(0.0)
    return cols


def fit_standardization(train: DataFrame, params: FeatureParams) -> tuple[dict, dict]:
    """Mean and population standard deviation (1 where it is 0) of each numeric model column."""
    imputed = train.select(*[e.alias(n) for n, e in _imputed(params).items()])
    names = params.numeric_columns()
    stats = imputed.agg(*[F.avg(n).alias(f"m_{n}") for n in names],
                        *[F.stddev_pop(n).alias(f"s_{n}") for n in names]).first()
    centre = {n: float(stats[f"m_{n}"]) for n in names}
    scale = {n: (float(stats[f"s_{n}"]) if stats[f"s_{n}"] else 1.0) for n in names}
    return centre, scale


def fit_features(train: DataFrame) -> FeatureParams:
    """Fit every transformation parameter on the training rows."""
    params = FeatureParams()
    params.bounds, params.medians, params.gaps = fit_numeric(train)
    params.categories = fit_categories(train)
    params.centre, params.scale = fit_standardization(train, params)
    return params


def apply_features(df: DataFrame, params: FeatureParams, keep: list[str]) -> DataFrame:
    """Finite model inputs under stable names, keeping the ``keep`` columns."""
    imputed = _imputed(params)
    cols = [F.col(k) for k in keep]
    for n in params.numeric_columns():
        cols.append(((imputed[n] - F.lit(params.centre[n])) / F.lit(params.scale[n])).alias(n))
    for c in CATEGORICAL:
        value = F.coalesce(F.col(c), F.lit("unknown"))
        for v in params.categories[c]:
            cols.append(F.when(value == F.lit(v), 1.0).otherwise(0.0).alias(f"{c}_{v}"))
    return df.select(*cols)


def fitted_parameters(params: FeatureParams, spark) -> DataFrame:
    """(feature, parameter, value) rows of everything learned, for reports."""
    rows = []
    for f in FEATURES:
        rows += [(f, "lower", params.bounds[f][0]), (f, "upper", params.bounds[f][1]),
                 (f, "median", params.medians[f]), (f, "has_gaps", float(params.gaps[f]))]
    for n in params.numeric_columns():
        rows += [(n, "mean", params.centre[n]), (n, "scale", params.scale[n])]
    for c in CATEGORICAL:
        rows += [(c, f"category:{v}", float(i)) for i, v in enumerate(params.categories[c])]
    return spark.createDataFrame(rows, "feature string, parameter string, value double")


class DeliveryFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted delivery feature transformation, persisted as its parameter JSON."""

    paramsJson = Param(Params._dummy(), "paramsJson", "fitted parameters as JSON",
                       typeConverter=TypeConverters.toString)
    keepCols = Param(Params._dummy(), "keepCols", "columns carried through",
                     typeConverter=TypeConverters.toListString)

    def __init__(self, paramsJson: str = "{}", keepCols: list[str] | None = None):
        super().__init__()
        self._setDefault(paramsJson="{}", keepCols=["order_id"])
        self._set(paramsJson=paramsJson, keepCols=keepCols or ["order_id"])

    def fitted(self) -> FeatureParams:
        return FeatureParams.from_json(self.getOrDefault(self.paramsJson))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep = [c for c in self.getOrDefault(self.keepCols) if c in dataset.columns]
        return apply_features(dataset, self.fitted(), keep)


def train_classifier(matrix: DataFrame, params: FeatureParams) -> tuple[PipelineModel, int]:
    """Fit L2 logistic regression with objective 1/2 |w|^2 + sum of log-losses.

    MLlib minimises mean log-loss + regParam/2 |w|^2, so regParam = 1/n gives
    the same minimiser; the intercept is not penalised and features are not
    re-standardised (standardization=False keeps the penalty on w itself).
    """
    train = matrix.where(F.col("split") == "train")
    n = train.count()
    if n == 0:
        raise FitFailed("the training split is empty")
    assembler = VectorAssembler(inputCols=params.columns(), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / n,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=2000, tol=1e-11)
    # The optimiser makes one pass per iteration: keep the assembled rows cached,
    # spread evenly over the session's shuffle partitions.
    data = assembler.transform(train.withColumn("label", F.col("late").cast("double"))) \
        .select("features", "label")
    data = data.hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)
    model = lr.fit(data)
    data.unpersist()
    return model, n


def coefficients(model, params: FeatureParams, spark) -> DataFrame:
    rows = [(name, float(w)) for name, w in zip(params.columns(), model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def scoring_pipeline(params: FeatureParams, lr_model, keep: list[str]) -> PipelineModel:
    """Transformation, assembler and classifier as one saveable PipelineModel."""
    return PipelineModel(stages=[DeliveryFeatures(params.to_json(), keep),
                                 VectorAssembler(inputCols=params.columns(), outputCol="features"),
                                 lr_model])


def probabilities(scored: DataFrame) -> F.Column:
    return vector_to_array(F.col("probability")).getItem(1)


# ---------------------------------------------------------------- evaluation

def confusion_matrix(scores: DataFrame) -> DataFrame:
    """tn, fp, fn, tp per (model, split), predicting 1 when probability >= 0.5."""
    pred = F.col("probability") >= F.lit(THRESHOLD)
    pos = F.col("late") == 1
    return scores.groupBy("model", "split").agg(
        *[F.count_if(cond).cast("bigint").alias(name) for name, cond in (
            ("tn", ~pos & ~pred), ("fp", ~pos & pred), ("fn", pos & ~pred), ("tp", pos & pred))])


def classification_metrics(confusion: DataFrame) -> DataFrame:
    c = F.col
    rows = c("tn") + c("fp") + c("fn") + c("tp")

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))

    recall1 = ratio(c("tp"), c("tp") + c("fn"))
    recall0 = ratio(c("tn"), c("tn") + c("fp"))
    has1, has0 = (c("tp") + c("fn")) > 0, (c("tn") + c("fp")) > 0
    balanced = (F.when(has1, recall1).otherwise(0.0) + F.when(has0, recall0).otherwise(0.0)) \
        / (has1.cast("double") + has0.cast("double"))
    return confusion.select(
        "model", "split", rows.alias("rows"), (c("fn") + c("tp")).alias("positives"),
        ratio(c("tp") + c("tn"), rows).alias("accuracy"), balanced.alias("balanced_accuracy"),
        ratio(c("tp"), c("tp") + c("fp")).alias("precision"), recall1.alias("recall"),
        ratio(2 * c("tp"), 2 * c("tp") + c("fp") + c("fn")).alias("f1"))


def exact_auc(scores: DataFrame, groups: list[str], buckets: int = 256) -> DataFrame:
    """Exact ROC AUC per group (ties count one half); null with a single class.

    For each distinct score, negatives ranked strictly below are a running sum.
    The running sum is split into score ranges chosen by approximate quantiles:
    range totals give each range's offset (a small table), and a window inside
    each range finishes the sum, so no task sees a whole group.
    """
    per_score = scores.groupBy(*groups, "probability").agg(
        F.count_if(F.col("late") == 1).alias("pos"), F.count_if(F.col("late") == 0).alias("neg"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = scores.groupBy(*groups).agg(
        F.percentile_approx("probability", probs, 10_000).alias("_bounds"))
    bucketed = per_score.join(F.broadcast(bounds), groups).withColumn(
        "_b", F.size(F.filter("_bounds", lambda b: b < F.col("probability")))).drop("_bounds")
    totals = bucketed.groupBy(*groups, "_b").agg(F.sum("neg").alias("_bneg"))
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bneg").over(
        Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_bneg")
    inner = Window.partitionBy(*groups, "_b").orderBy("probability") \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_below", F.coalesce(F.sum("neg").over(inner), F.lit(0))) \
        .join(offsets, [*groups, "_b"])
    contrib = F.col("pos") * (F.col("_off") + F.col("_below") + F.col("neg") * 0.5)
    agg = ranked.groupBy(*groups).agg(F.sum(contrib).alias("_w"), F.sum("pos").alias("_p"),
                                      F.sum("neg").alias("_n"))
    return agg.select(*groups, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                      F.col("_w") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc"))


def evaluation_table(scores: DataFrame) -> DataFrame:
    """Metrics, confusion cells and AUC per (model, split)."""
    # One row per (model, split): computed once, then reused as a small table.
    cells = confusion_matrix(scores)
    confusion = scores.sparkSession.createDataFrame(cells.collect(), cells.schema)
    metrics = classification_metrics(confusion)
    auc = exact_auc(scores, ["model", "split"])
    return metrics.join(confusion, ["model", "split"]).join(auc, ["model", "split"], "left") \
        .select("model", "split", "rows", "positives", "accuracy", "balanced_accuracy",
                "precision", "recall", "f1", "tn", "fp", "fn", "tp", "auc")
