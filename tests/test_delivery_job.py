import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import delivery as dv
from ledgerlake.plans.delivery_job import DeliveryJob, LineageBroken
from test_delivery import COLS, raw_rows


def test_staged_job_scores_reload_and_lineage(spark, workdir):
    raw = spark.createDataFrame(raw_rows(), COLS)
    job = DeliveryJob(spark, workdir)
    metrics = {(r.model, r.split): r for r in job.run(raw).collect()}
    assert set(metrics) == {(m, s) for m in ("logistic", "baseline")
                            for s in ("validation", "test")}
    assert metrics[("baseline", "test")].auc == 0.5
    assert metrics[("logistic", "test")].auc > 0.9  # the label follows distance
    assert [s for s, status, _ in job.lineage() if status != "valid"] == []
    new = raw.select(*dv.NEW_COLUMNS).withColumn("order_id", F.concat(F.lit("NEW"),
                                                                      F.col("order_id")))
    first = {r.order_id: r.probability for r in job.score(new).collect()}
    again = {r.order_id: r.probability for r in DeliveryJob(spark, workdir).score(new).collect()}
    assert first == again and len(first) == raw.count()
    # Stored predictions equal a fresh scoring of the same rows with the reloaded model.
    stored = job._read("evaluate", "predictions").where("model = 'logistic'")
    one = stored.first()
    assert first["NEW" + one.order_id] == pytest.approx(one.probability, abs=1e-9)
    # Altering a stored split file invalidates that stage and every later one.
    rows = job._read("split", "rows")
    rows.withColumn("late", F.lit(1)).write.mode("overwrite").parquet(f"{workdir}/altered")
    spark.read.parquet(f"{workdir}/altered").write.mode("overwrite") \
        .partitionBy("split").parquet(job.path("split", "out/rows"))
    status = {s: st for s, st, _ in job.lineage()}
    assert status["ingest"] == "valid" and status["clean"] == "valid"
    assert status["split"] in ("changed", "missing")  # rewritten files get new names
    assert all(status[s] == "invalidated" for s in ("features", "train", "evaluate"))
    with pytest.raises(LineageBroken):
        job.score(new)


def test_guards_stop_the_job(spark, workdir):
    few_days = spark.createDataFrame(raw_rows(days=30), COLS)
    with pytest.raises(dv.SplitGuardFailed):
        DeliveryJob(spark, workdir + "/a").run(few_days)
    with pytest.raises(ValueError):
        DeliveryJob(spark, workdir + "/b").run(few_days.select(*reversed(dv.RAW_COLUMNS)))
