"""Checks of whole-table jobs against plain Python on the sample tables."""

import hashlib
import hmac
import json
import os

import duckdb
import pytest

from ledgerlake.plans import delivery_job, governance


@pytest.fixture(scope="module")
def sf01(tables):
    return os.path.join(tables, "sf0.01")


def test_pseudonyms_equal_python_hmac(spark, sf01):
    key = b"test-pseudonym-key-19c2"  # the sample tables' pseudonym key
    for r in governance.pseudonymize_job(spark, sf01).collect():
        assert r.pseudonym == hmac.new(key, r.customer.encode(), hashlib.sha256).hexdigest()


def test_fingerprint_equals_python(spark, sf01):
    rows = governance.minimize_job(spark, sf01).collect()
    digests = sorted(hashlib.sha256(json.dumps(
        r.asDict(), sort_keys=True, separators=(",", ":"), ensure_ascii=False).encode()
    ).hexdigest() for r in rows)
    expected = hashlib.sha256("".join(d + "\n" for d in digests).encode()).hexdigest()
    got = governance.table_fingerprint_job(spark, sf01).first()
    assert (got.rows, got.fingerprint) == (len(rows), expected)


def test_fitted_parameters_report(spark, sf01):
    rows = delivery_job.fitted_parameters_job(spark, sf01).collect()
    kinds = {(r.feature, r.parameter) for r in rows}
    assert ("order_value", "lower") in kinds and ("channel", "category:web") in kinds


def test_sorted_digests_are_hashed_in_the_tasks(spark, monkeypatch):
    from ledgerlake.operators.fingerprint import sorted_digest_fingerprint
    df = spark.range(25_000).repartition(3)
    digests = sorted(hashlib.sha256(b'{"id":%d}' % i).hexdigest() for i in range(25_000))
    for name in ("collect", "toLocalIterator", "toPandas", "toArrow"):
        monkeypatch.delattr(type(df), name)
    assert sorted_digest_fingerprint(df) == (25_000, hashlib.sha256("".join(d + "\n" for d in digests).encode()).hexdigest())
    assert sorted_digest_fingerprint(df.where("id < 0")) == (0, hashlib.sha256().hexdigest())
