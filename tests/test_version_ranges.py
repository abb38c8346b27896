import hashlib
import json

from pyspark.sql import functions as F

from ledgerlake.plans import version_ranges as vr

SCHEMA = "order_id long, sale_date date, category string, quantity long, revenue_cents long, cost_cents long, profit_cents long"


def _state(spark, ids, changed=()):
    rows = spark.createDataFrame([(i,) for i in ids], "order_id long").select(
        "order_id", F.lit("2026-01-05").cast("date").alias("sale_date"), F.lit("café").alias("category"),
        F.lit(2).cast("long").alias("quantity"), (F.col("order_id") * 3).alias("revenue_cents"),
        F.lit(None).cast("long").alias("cost_cents"), F.lit(1).cast("long").alias("profit_cents"))
    return rows.withColumn("quantity", F.when(F.col("order_id").isin(*changed, -1), 9).otherwise(F.col("quantity")))


def _expected(rows):
    """All digests of one version by plain Python."""
    below, found = {r.order_id: (1, _row_digest(r)) for r in rows}, {}
    for level in range(1, 5):
        groups = {}
        for number in sorted(below):
            groups.setdefault(number // 100 if level < 4 else 0, []).append(below[number])
        below = {n: (sum(r for r, _ in own), hashlib.sha256("".join(d + "\n" for _, d in own).encode()).hexdigest())
                 for n, own in groups.items()}
        found |= {(level, n): own for n, own in below.items()}
    return found


def _row_digest(row):
    record = row.asDict() | {"sale_date": row.sale_date.isoformat()}
    text = json.dumps(record, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode()).hexdigest()


def test_differing_ranges_are_those_of_a_full_comparison(spark, workdir):
    ids = [*range(95, 310), 20_001, 3_000_007]
    a, b = _state(spark, ids), _state(spark, [*ids[:-1], 45_000], changed=[120, 121])
    vr.range_digests(a.repartition(5), f"{workdir}/a")
    vr.range_digests(b, f"{workdir}/b")
    then, now = _expected(a.collect()), _expected(b.collect())
    want = {(*key, *(then.get(key, (0, None))), *(now.get(key, (0, None))))
            for key in then.keys() | now.keys() if then.get(key) != now.get(key)}
    got = vr.differing_ranges(spark, f"{workdir}/a", f"{workdir}/b").collect()
    assert {(r.level, r.range_no, r.rows_a, r.digest_a, r.rows_b, r.digest_b) for r in got} == want and len(got) == len(want)
    assert {r.range_no for r in got if r.level == 1} == {1, 450, 30_000}


def test_equal_and_empty_versions(spark, workdir):
    vr.range_digests(_state(spark, range(500)), f"{workdir}/a")
    vr.range_digests(_state(spark, range(500)).repartition(7), f"{workdir}/b")
    vr.range_digests(_state(spark, [1]).limit(0), f"{workdir}/none")
    assert vr.differing_ranges(spark, f"{workdir}/a", f"{workdir}/b").count() == 0
    assert vr.differing_ranges(spark, f"{workdir}/none", f"{workdir}/none").count() == 0
    assert vr.differing_ranges(spark, f"{workdir}/none", f"{workdir}/a").where("level = 4 AND rows_a = 0 AND rows_b = 500").count() == 1
