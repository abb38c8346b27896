"""The delivery-delay job as stored stages with manifests and lineage checks.

Stages run in order (ingest, clean, split, features, train, evaluate). Each
stage reads only what earlier stages stored, first re-hashing their files
against their manifests, and writes its own outputs plus a manifest with file
hashes, row counts, parameters and the hashes of the upstream manifests. A
missing or changed artefact therefore invalidates every later stage.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.crypto import canonical_json_text
from ledgerlake.operators.fingerprint import content_fingerprint
from ledgerlake.operators.stats import ACCURACY
from ledgerlake.plans import delay_model as dm
from ledgerlake.plans import delivery as dv
from ledgerlake.session import ensure_checkpoint_dir, table_job, work_dir
from ledgerlake.sources import files
from ledgerlake.sources.tables import read_table, require_columns

STAGES = ["ingest", "clean", "split", "features", "train", "evaluate"]


class LineageBroken(RuntimeError):
    """An upstream stage output is missing or differs from its manifest."""


def snapshot_ingest(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Replace the raw table with the whole input as text; the row count is checked.

    The snapshot is written to a new generation and becomes the raw table only
    when its manifest is written, after the read-back count matched.
    """
    require_columns(raw, dv.RAW_COLUMNS)
    text = raw.select(*[F.col(c).cast("string").alias(c) for c in dv.RAW_COLUMNS])
    expected = text.count()
    gen = files.new_generation(root)
    text.write.mode("errorifexists").parquet(f"{gen}/raw")
    written = spark.read.parquet(f"{gen}/raw")
    got = written.count()
    if got != expected:
        raise RuntimeError(f"snapshot wrote {got} rows, read {expected}")
    hashes = [r.asDict() for r in files.file_hashes(spark, f"{gen}/raw").collect()]
    content = content_fingerprint(written).first()["fingerprint"]
    files.write_json_records(spark, [{"rows": got, "content_hash": content, "files": hashes}],
                             f"{gen}/manifest")
    return spark.read.parquet(f"{gen}/raw")


class DeliveryJob:
    """Runs and checks the staged delivery-delay job under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, stage: str, output: str = "") -> str:
        return f"{self.root}/stages/{stage}" + (f"/{output}" if output else "")

    # -- manifests ----------------------------------------------------------
    def _hashes(self, stage: str) -> list[dict]:
        try:
            rows = files.file_hashes(self.spark, self.path(stage, "out")).collect()
        except AnalysisException:
            return []
        return sorted(({"file": r["file"], "bytes": r["bytes"], "sha256": r["sha256"]}
                       for r in rows), key=lambda x: x["file"])

    def manifest(self, stage: str) -> dict | None:
        try:
            return files.read_json_records(self.spark, self.path(stage, "manifest"))[0]
        except AnalysisException:
            return None

    @staticmethod
    def _digest(manifest: dict) -> str:
        return hashlib.sha256(canonical_json_text(manifest).encode("utf-8")).hexdigest()

    def _seal(self, stage: str, rows: dict, parameters: dict | None = None) -> None:
        upstream = {s: self._digest(self.manifest(s)) for s in STAGES[:STAGES.index(stage)]}
        files.write_json_records(self.spark, [{
            "stage": stage, "files": self._hashes(stage), "rows": rows,
            "parameters": parameters or {}, "upstream": upstream}], self.path(stage, "manifest"))

    def _hashes_of(self, stages: list[str]) -> dict[str, dict[str, str]]:
        """Current file hashes of several stages' outputs, in one pass over their files."""
        found = {s: {} for s in stages}
        if not stages:
            return found
        try:
            rows = files.file_hashes(self.spark, f"{self.root}/stages",
                                     [f"{s}/out" for s in stages]).collect()
        except AnalysisException:  # an output folder is gone: hash stage by stage
            return {s: {f["file"]: f["sha256"] for f in self._hashes(s)} for s in stages}
        for r in rows:
            stage, _, rest = r["file"].partition("/out/")
            if stage in found:
                found[stage][rest] = r["sha256"]
        return found

    def lineage(self, upto: str | None = None) -> list[tuple[str, str, str]]:
        """(stage, status, detail): valid, missing, changed or invalidated, in stage order.

        With ``upto``, only the stages before it are checked (what that stage reads).
        """
        stages = STAGES[:STAGES.index(upto)] if upto else STAGES
        manifests = {s: self.manifest(s) for s in stages}
        current = self._hashes_of([s for s in stages if manifests[s] is not None])
        out, broken = [], None
        for stage in stages:
            m = manifests[stage]
            if broken is not None:
                out.append((stage, "invalidated", f"upstream stage {broken} is not valid"))
                continue
            if m is None:
                status, detail = "missing", "no manifest"
            else:
                now = current[stage]
                then = {f["file"]: f["sha256"] for f in m["files"]}
                ups = {u: self._digest(manifests[u]) if manifests.get(u) else None
                       for u in m["upstream"]}
                if set(then) - set(now):
                    status, detail = "missing", f"{len(set(then) - set(now))} files missing"
                elif now != then:
                    status, detail = "changed", "file hashes differ from the manifest"
                elif ups != m["upstream"]:
                    status, detail = "changed", "an upstream manifest changed"
                else:
                    status, detail = "valid", f"{len(then)} files verified"
            out.append((stage, status, detail))
            if status != "valid":
                broken = stage
        return out

    def _require(self, stage: str) -> None:
        for name, status, detail in self.lineage(upto=stage):
            if status != "valid":
                raise LineageBroken(f"{name} is {status}: {detail}")

    def _read(self, stage: str, output: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage, f"out/{output}"))

    # -- stages -------------------------------------------------------------
    def ingest(self, raw: DataFrame) -> None:
        require_columns(raw, dv.RAW_COLUMNS)
        snap = snapshot_ingest(self.spark, raw, f"{self.root}/raw")
        snap.write.parquet(self.path("ingest", "out/raw"))
        self._seal("ingest", {"raw": self._read("ingest", "raw").count()})

    def clean(self) -> None:
        self._require("clean")
        raw = self._read("ingest", "raw")
        tagged = dv.tag_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
        dv.clean_rows(tagged).write.parquet(self.path("clean", "out/clean"))
        dv.quarantine_rows(tagged).write.parquet(self.path("clean", "out/quarantine"))
        dv.quality_profile(raw, tagged).write.parquet(self.path("clean", "out/profile"))
        tagged.unpersist()
        profile = self._read("clean", "profile").first().asDict()
        self._seal("clean", profile)

    def split(self) -> None:
        self._require("split")
        clean = self._read("clean", "clean")
        days, v, t = dv.checked_cutoffs(clean)
        split = dv.assign_split(clean, v, t)
        dv.check_split(split)
        split.where(F.col("split") != "embargo").write.partitionBy("split") \
            .parquet(self.path("split", "out/rows"))
        split.where(F.col("split") == "embargo").drop("split") \
            .write.parquet(self.path("split", "out/embargo"))
        counts = {r["split"]: r["n"] for r in split.groupBy("split")
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        self._seal("split", counts, {"distinct_days": days, "validation_cut": str(v),
                                     "test_cut": str(t)})

    def features(self) -> dm.FeatureParams:
        self._require("features")
        rows = self._read("split", "rows")
        derived = dv.derive_features(rows).join(rows.select("order_id", "split", "late"),
                                                "order_id")
        train = derived.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
        params = dm.fit_features(train)
        train.unpersist()
        dm.apply_features(derived, params, ["order_id", "split", "late"]).write \
            .partitionBy("split").parquet(self.path("features", "out/matrix"))
        dm.fitted_parameters(params, self.spark).write.parquet(self.path("features", "out/params"))
        self.spark.createDataFrame([(params.to_json(),)], "params string") \
            .write.parquet(self.path("features", "out/params_json"))
        self._seal("features", {"columns": len(params.columns())},
                   {"feature_names": params.columns()})
        return params

    def load_params(self) -> dm.FeatureParams:
        return dm.FeatureParams.from_json(self._read("features", "params_json").first()["params"])

    def train(self) -> None:
        self._require("train")
        params = self.load_params()
        matrix = self._read("features", "matrix")
        model, n = dm.train_classifier(matrix, params)
        dm.scoring_pipeline(params, model, ["order_id"]).write() \
            .save(self.path("train", "out/model"))
        dm.coefficients(model, params, self.spark).write.parquet(
            self.path("train", "out/coefficients"))
        prior = matrix.where(F.col("split") == "train").agg(F.avg("late")).first()[0]
        self.spark.createDataFrame([(float(prior),)], "prior double").write.parquet(
            self.path("train", "out/prior"))
        scores = self._scores(matrix, params, model, float(prior), ["validation"])
        dm.evaluation_table(scores).write.parquet(self.path("train", "out/validation_metrics"))
        self._seal("train", {"train_rows": n}, {"reg_param": 1.0 / n})

    def _scores(self, matrix, params, model, prior, splits) -> DataFrame:
        from pyspark.ml.feature import VectorAssembler
        held = matrix.where(F.col("split").isin(*splits))
        assembled = VectorAssembler(inputCols=params.columns(), outputCol="features") \
            .transform(held)
        logit = model.transform(assembled).select(
            "order_id", "split", "late", F.lit("logistic").alias("model"),
            vector_probability().alias("probability"))
        base = held.select("order_id", "split", "late", F.lit("baseline").alias("model"),
                           F.lit(prior).alias("probability"))
        return logit.unionByName(base)

    def evaluate(self) -> DataFrame:
        self._require("evaluate")
        params = self.load_params()
        pipeline = PipelineModel.load(self.path("train", "out/model"))
        lr = pipeline.stages[-1]
        prior = self._read("train", "prior").first()["prior"]
        matrix = self._read("features", "matrix")
        scores = self._scores(matrix, params, lr, prior, ["validation", "test"])
        scores.select("order_id", "split", "model", "probability").write \
            .parquet(self.path("evaluate", "out/predictions"))
        preds = self._read("evaluate", "predictions").join(
            matrix.select("order_id", "late"), "order_id")
        table = dm.evaluation_table(preds)
        files.write_json_frame(table, self.path("evaluate", "out/metrics"))
        self._seal("evaluate", {"predictions": preds.count()})
        return self.spark.read.schema(table.schema).json(self.path("evaluate", "out/metrics"))

    def run(self, raw: DataFrame) -> DataFrame:
        self.ingest(raw)
        self.clean()
        self.split()
        self.features()
        self.train()
        return self.evaluate()

    def score(self, new_orders: DataFrame) -> DataFrame:
        """Score unlabelled orders with the stored pipeline; nothing is rejected."""
        self._require("evaluate")
        pipeline = PipelineModel.load(self.path("train", "out/model"))
        derived = dv.derive_features(dv.coerce_new_orders(new_orders))
        scored = pipeline.transform(derived)
        p = vector_probability()
        return scored.select("order_id", p.alias("probability"),
                             (p >= F.lit(dm.THRESHOLD)).cast("int").alias("prediction"))


def vector_probability():
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col("probability")).getItem(1)


# ---------------------------------------------------------------- table-level jobs

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_orders_raw")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.clean_rows(dv.tag_rows(_raw(spark, tables_dir)))


class _Prepared:
    """Clean rows, split and derived features of one raw table, kept for reuse."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        # Reliable checkpoints in the shared checkpoint folder: later passes read
        # the stored rows instead of re-cleaning, and a lost executor loses nothing.
        ensure_checkpoint_dir(spark)
        clean = _clean(spark, tables_dir).checkpoint()
        self.clean = clean
        self.split = dv.temporal_split(clean)
        self.derived = dv.derive_features(clean).join(
            self.split.select("order_id", "split", "late"), "order_id").checkpoint()
        self.train = self.derived.where(F.col("split") == "train")
        self._params = None

    @property
    def params(self) -> dm.FeatureParams:
        if self._params is None:
            self._params = dm.fit_features(self.train)
        return self._params

    def matrix(self) -> DataFrame:
        return dm.apply_features(self.derived.where(F.col("split") != "embargo"), self.params,
                                 ["order_id", "split", "late"])

    def scores(self) -> DataFrame:
        from pyspark.ml.feature import VectorAssembler
        matrix = self.matrix().checkpoint()
        model, _ = dm.train_classifier(matrix, self.params)
        prior = matrix.where(F.col("split") == "train").agg(F.avg("late")).first()[0]
        held = matrix.where(F.col("split").isin("validation", "test"))
        assembled = VectorAssembler(inputCols=self.params.columns(), outputCol="features") \
            .transform(held)
        logit = model.transform(assembled).select(
            "order_id", "split", "late", F.lit("logistic").alias("model"),
            vector_probability().alias("probability"))
        base = held.select("order_id", "split", "late", F.lit("baseline").alias("model"),
                           F.lit(float(prior)).alias("probability"))
        return logit.unionByName(base)


@table_job
def delivery_raw_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_ingest(spark, _raw(spark, tables_dir), work_dir(spark, "delivery-raw"))


def _stored_job(spark: SparkSession, tables_dir: str, *stages: str) -> DeliveryJob:
    """A delivery job in a fresh folder, run and stored up to the last of ``stages``."""
    job = DeliveryJob(spark, work_dir(spark, "delivery-job"))
    job.ingest(_raw(spark, tables_dir))
    for stage in stages:
        getattr(job, stage)()
    return job


@table_job
def delivery_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored clean orders; rejected rows and the quality profile are stored beside them."""
    return _stored_job(spark, tables_dir, "clean")._read("clean", "clean")


@table_job
def delivery_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.quarantine_rows(dv.tag_rows(_raw(spark, tables_dir)))


@table_job
def delivery_quality_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return dv.quality_profile(raw, dv.tag_rows(raw))


@table_job
def delivery_conflicting_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.conflicting_ids(_raw(spark, tables_dir).select(*dv.RAW_COLUMNS).dropDuplicates())


@table_job
def temporal_cutoffs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir).checkpoint()
    dv.checked_cutoffs(clean)
    return dv.temporal_cutoffs(clean)


@table_job
def temporal_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.temporal_split(_clean(spark, tables_dir).checkpoint()).select("order_id", "order_date", "split")


@table_job
def split_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    clean = _clean(spark, tables_dir).checkpoint()
    return dv.split_profile(dv.temporal_split(clean), dv.temporal_cutoffs(clean))


@table_job
def derive_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dv.derive_features(_clean(spark, tables_dir))


@table_job
def winsorize_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _Prepared(spark, tables_dir)
    bounds = dm.fit_bounds(p.train)
    return spark.createDataFrame([(f, *bounds[f]) for f in dv.FEATURES],
                                 "feature string, lower double, upper double")


@table_job
def winsorize_bounds_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds from approximate quantiles (rank error at most rows / 10,000), one pass."""
    p = _Prepared(spark, tables_dir)
    long = p.train.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
        for f in dv.FEATURES])).alias("x")).select("x.*")
    q = long.groupBy("feature").agg(F.percentile_approx(
        "v", [dm.LOWER_Q, dm.UPPER_Q], ACCURACY).alias("q"))
    return q.select("feature", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"))


@table_job
def impute_medians_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = _Prepared(spark, tables_dir).params
    return spark.createDataFrame([(f, params.medians[f], bool(params.gaps[f]))
                                  for f in dv.FEATURES],
                                 "feature string, median double, has_gaps boolean")


@table_job
def standardize_params_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = _Prepared(spark, tables_dir).params
    return spark.createDataFrame([(c, params.centre[c], params.scale[c])
                                  for c in params.numeric_columns()],
                                 "column string, mean double, scale double")


@table_job
def one_hot_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    params = _Prepared(spark, tables_dir).params
    return spark.createDataFrame([(c, v, i) for c in dv.CATEGORICAL
                                  for i, v in enumerate(params.categories[c])],
                                 "feature string, category string, position int")


@table_job
def feature_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored model inputs of every split, in the order of the fitted columns."""
    job = _stored_job(spark, tables_dir, "clean", "split", "features")
    return job._read("features", "matrix").select("order_id", "split", "late", *job.load_params().columns())


@table_job
def delay_model_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coefficients of the stored model; its validation metrics are stored with it."""
    return _stored_job(spark, tables_dir, "clean", "split", "features", "train")._read("train", "coefficients")


@table_job
def prior_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _Prepared(spark, tables_dir)
    prior = p.train.agg(F.avg("late")).first()[0]
    return p.derived.where(F.col("split").isin("validation", "test")).select(
        "order_id", "split", F.lit(float(prior)).alias("probability"))


@table_job
def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.confusion_matrix(_Prepared(spark, tables_dir).scores())


@table_job
def classification_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.classification_metrics(dm.confusion_matrix(_Prepared(spark, tables_dir).scores()))


@table_job
def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.exact_auc(_Prepared(spark, tables_dir).scores(), ["model", "split"])


@table_job
def evaluate_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored metrics of model and baseline; the probability of every order is stored with them."""
    folder = work_dir(spark, "evaluation")
    _Prepared(spark, tables_dir).scores().write.parquet(f"{folder}/probabilities")
    table = dm.evaluation_table(spark.read.parquet(f"{folder}/probabilities"))
    files.write_json_frame(table, f"{folder}/metrics")
    return spark.read.schema(table.schema).json(f"{folder}/metrics")


@table_job
def _ran_job(spark: SparkSession, tables_dir: str) -> tuple[DeliveryJob, DataFrame]:
    job = DeliveryJob(spark, work_dir(spark, "delivery-job"))
    return job, job.run(_raw(spark, tables_dir))


@table_job
def delivery_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ran_job(spark, tables_dir)[1]


@table_job
def batch_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    job, _ = _ran_job(spark, tables_dir)
    return job.score(read_table(spark, tables_dir, "delivery_orders_new"))


@table_job
def verify_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    job, _ = _ran_job(spark, tables_dir)
    return spark.createDataFrame(job.lineage(), "stage string, status string, detail string")


@table_job
def fitted_parameters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parameter learned from the training split, as (feature, parameter, value)."""
    return dm.fitted_parameters(_Prepared(spark, tables_dir).params, spark)
