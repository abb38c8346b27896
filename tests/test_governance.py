import hashlib
import hmac
import json

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.crypto import KeyRing, ZERO_SIGNATURE
from ledgerlake.plans import governance as gov

KEYS = KeyRing.from_text(pseudonym="k-pseudo", audit="k-audit", manifest="k-manifest",
                         encryption="k-encrypt")  # keys made up for the tests
SCHEMA = ("order_id bigint, sale_date string, customer string, contact string, category string, "
          "quantity bigint, unit_price_cents bigint, unit_cost_cents bigint, "
          "discount_cents bigint, status string")
ORDERS = [
    (1, "2026-01-01", "ENTITY_001", "contact_001@example.invalid", "Stationery", 2, 5000, 3000, 0,
     "completed"),
    (2, "2026-01-01", "ENTITY_002", "contact_002@example.invalid", "Computing", 1, 20000, 12000,
     1000, "completed"),
    (3, "2026-01-02", "ENTITY_003", "contact_003@example.invalid", "Stationery", 3, 4000, 2500, 0,
     "pending"),
    (4, "2026-01-02", "ENTITY_001", "contact_001@example.invalid", " Stationery", 5, 1000, 600, 0,
     "completed"),
    (5, "2026-01-03", "ENTITY_004", "contact_004@example.invalid", "Computing", 1, 8000, 5000, 0,
     "cancelled"),
    (6, "2026-01-03", "ENTITY_002", "contact_002@example.invalid", "Computing", 2, 12000, 8000,
     500, "completed"),
]


def test_hmac_matches_rfc4231(spark):
    # RFC 4231 test case 2.
    key, msg = b"Jefe", "what do ya want for nothing?"
    expected = "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843"
    ring = KeyRing({"pseudonym": key})
    df = spark.createDataFrame([(msg,)], "customer string")
    got = gov.pseudonymize(df, ring).first().customer_pseudonym
    assert got == expected == hmac.new(key, msg.encode(), hashlib.sha256).hexdigest()
    long_key = KeyRing({"pseudonym": b"\xaa" * 131})
    got = gov.pseudonymize(df, long_key).first().customer_pseudonym
    assert got == hmac.new(b"\xaa" * 131, msg.encode(), hashlib.sha256).hexdigest()


def test_keys_stay_out_of_plans(spark):
    df = spark.createDataFrame([("ENTITY_001",)], "customer string")
    plan = gov.pseudonymize(df, KeyRing.from_text(pseudonym="s3cr3t-pad-probe"))
    text = plan._jdf.queryExecution().toString()
    assert "s3cr3t" not in text and "73336372337" not in text


def test_minimize_and_gate(spark):
    src = spark.createDataFrame(ORDERS, SCHEMA)
    rows = gov.minimize(src, KEYS).collect()
    assert sorted(r.order_id for r in rows) == [1, 2, 4, 6]
    assert set(rows[0].asDict()) == set(gov.PUBLISHED_COLUMNS)
    assert {r.category for r in rows} == {"stationery", "computing"}
    assert sum(r.revenue_cents for r in rows) == 10000 + 19000 + 5000 + 23500
    gate = {r.rule: r.violations for r in gov.governance_gate(src).collect()}
    assert len(gate) == 11 and not any(gate.values())
    bad = src.unionByName(spark.createDataFrame([
        (7, "2026-13-01", "entity_9", "x@y", "  ", 0, -1, 5, 10, "refunded")], SCHEMA))
    gate = {r.rule: r.violations for r in gov.governance_gate(bad).collect()}
    for rule in ("invalid_sale_date", "customer_pattern", "contact_pattern", "blank_category",
                 "quantity_out_of_range", "money_out_of_range", "status_outside_domain",
                 "discount_above_gross"):
        assert gate[rule] == 1, rule


def test_publish_diff_restore_and_tamper(spark, workdir):
    store = gov.GovernedStore(spark, workdir, KEYS)
    src = spark.createDataFrame(ORDERS, SCHEMA)
    v1 = store.publish(src, "2026-01-01", "2026-01-31")
    assert v1 == "v0001" and store.read().count() == 4
    assert all(ok for _, ok, _ in store.verify(v1))
    changed = gov.source_upsert(src, spark.createDataFrame(
        [(3, "2026-01-02", "ENTITY_003", "contact_003@example.invalid", "Stationery", 3, 4000,
          2500, 0, "completed", 1)], SCHEMA + ", arrival int"))
    v2 = store.publish(changed, "2026-01-01", "2026-01-31")
    assert v2 == "v0002" and store.active_version() == "v0002"
    from ledgerlake.operators.compare import version_diff
    diff = {r.order_id: r.change for r in version_diff(store.read("v0001"), store.read("v0002"),
                                                       "order_id").collect()}
    assert diff == {3: "added"}
    alert = gov.volume_alert(store.read("v0001"), store.read("v0002")).first()
    assert (alert.rows_a, alert.rows_b, alert.row_change_pct, alert.alert) == (4, 5, 25.0, False)
    restored = store.restore("v0001")
    assert restored.count() == 4 and store.active_version() == "v0001"
    listed = {r.version: (r.rows, r.active) for r in store.list_versions().collect()}
    assert listed == {"v0001": (4, True), "v0002": (5, False)}
    # Tamper with one published file: verification must fail.
    path = store.part("published", "v0002")
    data = spark.read.parquet(path).withColumn("quantity", F.col("quantity") + 1)
    data.write.mode("overwrite").parquet(workdir + "/altered")
    spark.read.parquet(workdir + "/altered").write.mode("overwrite").parquet(path)
    assert not all(ok for _, ok, _ in store.verify("v0002"))
    with pytest.raises(gov.VerificationFailed):
        store.read("v0002")
    with pytest.raises(ValueError):
        store.read("v12")
    assert store.audit.verify().first().valid


def test_refused_and_empty_publications(spark, workdir):
    store = gov.GovernedStore(spark, workdir, KEYS)
    bad = spark.createDataFrame(ORDERS + [(7, "2026-01-05", "ENTITY_005", None, "Toys", 1, 100,
                                           50, 0, "cancelled")], SCHEMA)
    with pytest.raises(gov.PublicationRefused):
        store.publish(bad, "2026-01-01", "2026-01-31")
    assert store.catalog() == []
    assert store.publish(bad, "2025-01-01", "2025-01-31") == "v0001"
    assert store.read().count() == 0
    with pytest.raises(ValueError):
        store.publish(bad, "2026-02-01", "2026-01-01")


def test_every_month_is_a_version_of_its_own(spark, workdir):
    later = [(10, "2026-02-03", "ENTITY_007", "contact_007@example.invalid", "Toys", 1, 900, 500, 0, "completed"),
             (11, "2026-02-04", "ENTITY_007", None, "Toys", 0, 900, 500, 0, "completed"),
             (12, "2026-02-05", "ENTITY_007", "contact_007@example.invalid", "Toys", 1, 900, 500, 0, "pending"),
             (12, "2026-02-06", "ENTITY_007", "contact_007@example.invalid", "Toys", 1, 900, 500, 0, "pending"),
             (13, "2026-04-30", "ENTITY_008", "contact_008@example.invalid", "Toys", 2, 900, 500, 100, "completed"),
             (14, "2026-04-31x", "ENTITY_008", "contact_008@example.invalid", "Toys", 2, 900, 500, 100, "completed")]
    store = gov.GovernedStore(spark, workdir, KEYS)
    report = gov.monthly_version_report(store, spark.createDataFrame(ORDERS + later, SCHEMA), "2026-01", "2026-05")
    assert [tuple(r) for r in report.orderBy("month").collect()] == [
        ("2026-01", 6, 0, "v0001", 4, 57500, 37000, 20500), ("2026-02", 4, 3, None, None, None, None, None),
        ("2026-03", 0, 0, "v0002", 0, 0, 0, 0), ("2026-04", 1, 0, "v0003", 1, 1700, 1000, 700),
        ("2026-05", 0, 0, "v0004", 0, 0, 0, 0)]
    assert store.read("v0003").collect()[0].order_id == 13 and store.read("v0002").count() == 0
    statuses = [json.loads(r.payload)["status"] for r in store.audit.read().orderBy("seq").collect()]
    assert statuses == ["ok", "denied", "ok", "ok", "ok"] and store.audit.verify().first().valid
    assert store.publish(spark.createDataFrame(ORDERS, SCHEMA), "2026-01-01", "2026-01-31") == "v0005"


def test_raw_copy_round_trip_and_wrong_key(spark):
    src = spark.createDataFrame(ORDERS, SCHEMA)
    sealed = gov.encrypt_rows(src, KEYS, ["order_id"])
    opened = gov.decrypt_rows(sealed, KEYS).collect()
    assert all(json.loads(r.plain)["order_id"] == r.order_id for r in opened)
    wrong = KeyRing.from_text(encryption="another-key")
    assert gov.decrypt_rows(sealed, wrong).where("plain IS NOT NULL").count() == 0


def _chain(key: bytes, payloads):
    prev, out = ZERO_SIGNATURE, []
    for i, p in enumerate(payloads, start=1):
        sig = hmac.new(key, (prev + p).encode(), hashlib.sha256).hexdigest()
        out.append(("c1", i, p, prev, sig))
        prev = sig
    return out
