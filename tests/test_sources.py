import os

import pytest
from pyspark.sql import functions as F
from ledgerlake.plans.delivery_job import snapshot_ingest
from ledgerlake.sources import files


def test_csv_round_trip_keeps_spaces_and_empty_header(spark, workdir):
    df = spark.createDataFrame([(2, " padded "), (1, "b\tc")], "id bigint, name string")
    files.write_csv(df, f"{workdir}/out", order_by=["id"])
    back = files.csv_scan(spark, f"{workdir}/out", df.schema).orderBy("id").collect()
    assert [(r.id, r.name) for r in back] == [(1, "b\tc"), (2, " padded ")]
    files.write_csv(df.limit(0), f"{workdir}/empty")
    text = "".join(open(os.path.join(f"{workdir}/empty", f)).read()
                   for f in os.listdir(f"{workdir}/empty") if f.endswith(".csv"))
    assert text.strip() == "id,name"


def test_csv_scan_refuses_other_columns(spark, workdir):
    os.makedirs(f"{workdir}/in")
    with open(f"{workdir}/in/a.csv", "w") as fh:
        fh.write("id,nome\n1,x\n")
    schema = spark.createDataFrame([], "id bigint, name string").schema
    with pytest.raises(Exception):
        files.csv_scan(spark, f"{workdir}/in", schema).collect()


def test_json_export_refuses_nan(spark, workdir):
    df = spark.createDataFrame([(float("nan"),)], "x double")
    with pytest.raises(ValueError):
        files.write_json_frame(df, f"{workdir}/j")
    ok = spark.createDataFrame([(None, 1.5)], "a double, b double")
    files.write_json_frame(ok, f"{workdir}/k")
    assert '"a":null' in spark.read.text(f"{workdir}/k").first().value


def test_snapshot_ingest_replaces_instead_of_accumulating(spark, workdir):
    cols = ["order_id", "order_date", "order_value", "quantity", "distance_km", "channel",
            "region", "actual_delivery_days", "late"]
    raw = spark.createDataFrame([tuple(str(i) for i in range(9))] * 3,
                                ", ".join(f"{c} string" for c in cols))
    assert snapshot_ingest(spark, raw, workdir).count() == 3
    assert snapshot_ingest(spark, raw, workdir).count() == 3
    gen = files.latest_committed(spark, workdir)
    assert spark.read.parquet(f"{gen}/raw").count() == 3
    with pytest.raises(ValueError):
        snapshot_ingest(spark, raw.select(*reversed(cols)), workdir)


def test_file_hashes_detect_changes(spark, workdir):
    spark.range(5).write.parquet(f"{workdir}/p")
    before = {r.file: r.sha256 for r in files.file_hashes(spark, f"{workdir}/p").collect()}
    spark.range(6).withColumn("id", F.col("id") * 2).write.mode("overwrite").parquet(f"{workdir}/p")
    after = {r.file: r.sha256 for r in files.file_hashes(spark, f"{workdir}/p").collect()}
    assert before and before != after


def test_csv_keeps_every_text(spark, workdir):
    from pyspark.sql.types import StringType, StructField, StructType

    from ledgerlake.sources.files import read_csv, write_csv
    texts = [None, "", " ", 'say "no"', "back\\slash", "two\nlines", "a,b", "ends with \\", '"']
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    write_csv(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], schema), workdir + "/csv")
    assert {int(r.a): r.b for r in read_csv(spark, workdir + "/csv", schema).collect()} == dict(enumerate(texts))
