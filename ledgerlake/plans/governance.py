"""Governed publication of customer orders.

A period of the governed source is gated by the source rules, reduced to
its publishable form (completed orders, pseudonymous customer, money figures,
no contact or unit amounts) and written once as a new dataset version with an
authenticated encrypted copy of every extracted row, a signed manifest of file
hashes and figures, a catalog entry, an active pointer and an audit record.
Versions can be listed, verified, read, compared and restored.
"""

from __future__ import annotations

import calendar
import datetime as dt
import hashlib
import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.crypto import KeyRing, canonical_json, canonical_json_text, \
    hmac_sha256_hex
from ledgerlake.functions.money import discount_above_gross
from ledgerlake.functions.numbers import iso_date
from ledgerlake.functions.text import is_blank, normalize_label
from ledgerlake.operators.fingerprint import EMPTY_FINGERPRINT, content_fingerprint, digest_fingerprint
from ledgerlake.operators.rules import Rule, any_null, collect_counts, reasons, repeated_key_rows, \
    violation_counts
from ledgerlake.plans.audit import AuditTrail
from ledgerlake.sources import files
from ledgerlake.sources.tables import path_exists, read_table, require_columns
from ledgerlake.session import table_job, work_dir

SOURCE_COLUMNS = ["order_id", "sale_date", "customer", "contact", "category", "quantity",
                  "unit_price_cents", "unit_cost_cents", "discount_cents", "status"]
PUBLISHED_COLUMNS = ["order_id", "sale_date", "customer_pseudonym", "category", "quantity",
                     "revenue_cents", "cost_cents", "profit_cents"]
STATUSES = ("completed", "pending", "cancelled")
GOVERNANCE_RULE_ORDER = ["missing_value", "repeated_order_id", "id_not_positive",
                         "quantity_out_of_range", "money_out_of_range", "discount_above_gross",
                         "invalid_sale_date", "status_outside_domain", "blank_category",
                         "customer_pattern", "contact_pattern"]
CUSTOMER_PATTERN = r"\AENTITY_[0-9]{3,}\z"
CONTACT_PATTERN = r"\Acontact_[0-9]{3,}@example\.invalid\z"
MAX_QUANTITY = 100_000
MAX_MONEY = 1_000_000_000
ALERT_THRESHOLD_PCT = 30.0
VERSION_NAME = re.compile(r"\Av[0-9]{4}\Z")
POLICY = {"alert_row_change_pct": ALERT_THRESHOLD_PCT, "max_quantity": MAX_QUANTITY,
          "max_money_cents": MAX_MONEY, "published_columns": PUBLISHED_COLUMNS}

# Keys of the bundled example tables (made up); real deployments load a KeyRing from a key file.
EXAMPLE_KEYS = KeyRing.from_text(pseudonym="test-pseudonym-key-19c2",
                                 audit="test-audit-key-7f3a",
                                 manifest="example-manifest-key-5d1e",
                                 encryption="example-encryption-key-0b7c")


# ---------------------------------------------------------------- rules and minimisation

def _present(cols: list[str], cond):
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    return F.when(ok, cond)


def governance_rules() -> list[Rule]:
    c = F.col
    money = ["unit_price_cents", "unit_cost_cents", "discount_cents"]
    out_of_range = F.lit(False)
    for m in money:
        out_of_range = out_of_range | ~c(m).between(0, MAX_MONEY)
    return [
        Rule("missing_value", any_null(SOURCE_COLUMNS)),
        Rule("id_not_positive", c("order_id") <= 0),
        Rule("quantity_out_of_range", ~c("quantity").between(1, MAX_QUANTITY)),
        Rule("money_out_of_range", _present(money, out_of_range)),
        Rule("discount_above_gross", discount_above_gross(c("quantity"), c("unit_price_cents"),
                                                          c("discount_cents"))),
        Rule("invalid_sale_date", _present(["sale_date"], iso_date(c("sale_date")).isNull())),
        Rule("status_outside_domain", ~c("status").isin(*STATUSES)),
        Rule("blank_category", is_blank(c("category"))),
        Rule("customer_pattern", ~c("customer").rlike(CUSTOMER_PATTERN)),
        Rule("contact_pattern", ~c("contact").rlike(CONTACT_PATTERN)),
    ]


def governance_gate(source: DataFrame) -> DataFrame:
    """(rule, violations) for all eleven source rules, zeros included, in rule order."""
    counts = violation_counts(source, governance_rules(),
                              extra={"repeated_order_id": repeated_key_rows(source, ["order_id"])})
    order = {code: i for i, code in enumerate(GOVERNANCE_RULE_ORDER)}
    pos = F.create_map(*[x for code, i in order.items() for x in (F.lit(code), F.lit(i))])
    # One row per rule: sort inside a single partition, no range-partitioning pass.
    return counts.select("rule", "violations", pos[F.col("rule")].alias("_o")) \
        .coalesce(1).sortWithinPartitions("_o").drop("_o")


def pseudonymize(df: DataFrame, keys: KeyRing, column: str = "customer",
                 out: str = "customer_pseudonym") -> DataFrame:
    """Add ``out`` = hex HMAC-SHA256 of ``column`` under the pseudonym key (null stays null)."""
    with_mac = keys.with_hmac(df, "pseudonym", F.col(column), "_mac")
    return with_mac.withColumn(out, F.when(F.col(column).isNotNull(), F.col("_mac"))).drop("_mac")


def customer_pseudonyms(source: DataFrame, keys: KeyRing) -> DataFrame:
    """One row per distinct non-null customer with its pseudonym."""
    customers = source.select("customer").where(F.col("customer").isNotNull()).distinct()
    return pseudonymize(customers, keys, "customer", "pseudonym")


def minimize(source: DataFrame, keys: KeyRing, keep: tuple[str, ...] = ()) -> DataFrame:
    """Completed orders in publishable form; contact, status and unit amounts never leave.

    ``keep`` names further columns to carry along.
    """
    done = source.where(F.col("status") == F.lit("completed"))
    c = F.col
    revenue = c("quantity") * c("unit_price_cents") - c("discount_cents")
    cost = c("quantity") * c("unit_cost_cents")
    shaped = pseudonymize(done, keys).select(
        "order_id", "sale_date", "customer_pseudonym",
        normalize_label(c("category")).alias("category"), "quantity",
        revenue.alias("revenue_cents"), cost.alias("cost_cents"), *keep)
    return shaped.withColumn("profit_cents", c("revenue_cents") - c("cost_cents")) \
        .select(*PUBLISHED_COLUMNS, *keep)


def extract_period(source: DataFrame, start: str, end: str) -> DataFrame:
    """Orders whose sale_date text lies within [start, end]; null dates are outside."""
    check_period(start, end)
    return source.where(F.col("sale_date").between(F.lit(start), F.lit(end)))


def check_period(start: str, end: str) -> None:
    for bound in (start, end):
        if not isinstance(bound, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", bound):
            raise ValueError(f"malformed period bound {bound!r}")
        dt.date.fromisoformat(bound)
    if start > end:
        raise ValueError(f"period start {start} is after end {end}")


# ---------------------------------------------------------------- encrypted raw copy

def encrypt_rows(df: DataFrame, keys: KeyRing, key_cols: list[str],
                 columns: list[str] | None = None) -> DataFrame:
    """(key columns, sealed): AES-GCM of the canonical JSON of each row's ``columns``; GCM authenticates it."""
    spark = df.sparkSession
    payload = canonical_json(df, columns)
    keyed = df.select(*key_cols, payload.alias("_json")).crossJoin(
        F.broadcast(keys.aes_frame(spark, "encryption")))
    return keyed.select(*key_cols, F.aes_encrypt(F.col("_json"), F.col("_aes_key"),
                                                 F.lit("GCM")).alias("sealed"))


def decrypt_rows(sealed: DataFrame, keys: KeyRing) -> DataFrame:
    """Add ``plain`` = the decrypted JSON text, null for a wrong key or altered ciphertext."""
    spark = sealed.sparkSession
    keyed = sealed.crossJoin(F.broadcast(keys.aes_frame(spark, "encryption")))
    return keyed.withColumn("plain", F.try_aes_decrypt(F.col("sealed"), F.col("_aes_key"),
                                                       F.lit("GCM")).cast("string")) \
        .drop("_aes_key")


# ---------------------------------------------------------------- the version store

FILE_COLUMNS = ["file", "bytes", "sha256"]
PART_SCHEMAS = {
    "published": "order_id bigint, sale_date string, customer_pseudonym string, category string, quantity bigint, "
                 "revenue_cents bigint, cost_cents bigint, profit_cents bigint",
    "raw": "order_id bigint, sealed binary",
    "files": "file string, bytes bigint, sha256 string"}
NO_ROWS = {"rows": 0, "fingerprint": EMPTY_FINGERPRINT}


def invalid_rows(extract: DataFrame, by: str) -> DataFrame:
    """(by, source_rows, invalid_rows): rows that break at least one source rule, each counted once."""
    per_id = extract.groupBy(by, "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(reasons(governance_rules()) != "").alias("broken"))
    repeated = F.when(F.col("n") > 1, F.col("n")).otherwise(F.col("broken"))
    return per_id.groupBy(by).agg(F.sum("n").alias("source_rows"), F.sum(repeated).alias("invalid_rows"))


class PublicationRefused(RuntimeError):
    """The extract broke a source rule; no version was written."""


class VerificationFailed(RuntimeError):
    """A stored version failed an integrity check."""


class GovernedStore:
    """Versions, catalog, active pointer, serving table and audit trail under one folder.

    Each part of the versions (published rows, sealed raw copy, description, file
    list, manifest, catalog entry) is one table partitioned by version, so that
    many versions can be published and verified in single passes.
    """

    def __init__(self, spark: SparkSession, root: str, keys: KeyRing = EXAMPLE_KEYS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.audit = AuditTrail(spark, f"{self.root}/audit", keys, chain_id="governance")

    def part(self, name: str, version: str | None = None) -> str:
        """The folder of one part, of all versions or of one."""
        return f"{self.root}/{name}" + (f"/version={version}" if version else "")

    def _rows(self, name: str, versions: list[str]) -> DataFrame:
        """A part's rows of some versions, with their ``version``."""
        schema = f"{PART_SCHEMAS[name]}, version string"
        if not path_exists(self.spark, self.part(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.part(name)).where(F.col("version").isin(versions))

    def _write_records(self, name: str, records: dict[str, list[dict]]) -> None:
        rows = [(version, canonical_json_text(r)) for version, own in records.items() for r in own]
        self.spark.createDataFrame(rows, "version string, value string").coalesce(1) \
            .write.mode("append").partitionBy("version").text(self.part(name))

    def _read_records(self, folder: str, inner: str = "") -> list[dict]:
        return files.read_json_records(self.spark, folder + inner) if path_exists(self.spark, folder) else []

    def catalog(self) -> list[dict]:
        """Catalog entries, one per version (small: grows by one per publication)."""
        return sorted(self._read_records(self.part("catalog")), key=lambda r: r["version"])

    def active_version(self) -> str | None:
        moves = self._read_records(f"{self.root}/active", "/*")
        return max(moves, key=lambda r: r["at_ns"])["version"] if moves else None

    def _set_active(self, version: str) -> None:
        ns = time.time_ns()
        files.write_json_records(self.spark, [{"version": version, "at_ns": ns}],
                                 f"{self.root}/active/{ns:020d}")

    # -- publish ------------------------------------------------------------
    def publish(self, source: DataFrame, start: str = "2024-01-01", end: str = "2025-12-31",
                role: str = "engineer") -> str:
        """Publish one period as a new version; a row that breaks a source rule refuses it."""
        version = self.publish_periods(source, [(start, end)], role)[0]["version"]
        if version is None:
            counts = collect_counts(governance_gate(extract_period(source, start, end)))
            raise PublicationRefused(f"source rules broken: { {k: v for k, v in counts.items() if v} }")
        return version

    def publish_periods(self, source: DataFrame, periods: list[tuple[str, str]],
                        role: str = "engineer") -> list[dict]:
        """Publish each period as a version of its own, all in one pass over the source.

        Gates, minimises, encrypts, writes once, signs, catalogs, activates and audits.
        A period in which a row breaks a source rule gets no version. Returns, per
        period, ``start``, ``end``, ``source_rows``, ``invalid_rows`` and ``version``.
        """
        reports = [{"start": start, "end": end} for start, end in periods]
        try:
            require_columns(source, SOURCE_COLUMNS)
            for start, end in periods:
                check_period(start, end)
            if any(a[1] >= b[0] for a, b in zip(sorted(periods), sorted(periods)[1:])):
                raise ValueError("periods published together must not overlap")
            period = F.coalesce(*[F.when(F.col("sale_date").between(F.lit(start), F.lit(end)), F.lit(i))
                                  for i, (start, end) in enumerate(periods)])
            extract = source.withColumn("period", period).where("period IS NOT NULL")
            counts = {r["period"]: r for r in invalid_rows(extract, "period").collect()}
            for i, report in enumerate(reports):
                own = counts.get(i)
                report |= {"source_rows": own["source_rows"] if own else 0,
                           "invalid_rows": own["invalid_rows"] if own else 0, "version": None}
            good = [r for r in reports if not r["invalid_rows"]]
            for report, version in zip(good, self._free_versions(len(good)), strict=True):
                report["version"] = version
            if good:
                names = F.create_map(*[F.lit(x) for i, r in enumerate(reports) if r["version"]
                                       for x in (i, r["version"])])
                chosen = extract.withColumn("version", names[F.col("period")]).where("version IS NOT NULL")
                self._store(chosen.drop("period"), good)
                self._set_active(good[-1]["version"])
        except Exception as exc:
            self.audit.append_all(role, "publish", [("failed", {"start": start, "end": end, "error": str(exc)[:300]})
                                                    for start, end in periods])
            raise
        self.audit.append_all(role, "publish", [("ok" if r["version"] else "denied", r) for r in reports])
        return reports

    def _free_versions(self, count: int) -> list[str]:
        """The next names; one that a publication left behind half-way is never used again."""
        found, number = [], len(self.catalog())
        while len(found) < count:
            number += 1
            version = f"v{number:04d}"
            if not any(path_exists(self.spark, self.part(p, version)) for p in ("published", "raw", "meta")):
                found.append(version)
        return found

    def _store(self, extract: DataFrame, reports: list[dict]) -> None:
        """Write everything that belongs to the versions in ``extract``, the catalog entries last."""
        versions = [r["version"] for r in reports]
        for name, rows in (("published", minimize(extract, self.keys, keep=("version",))),
                           ("raw", encrypt_rows(extract, self.keys, ["order_id", "version"], SOURCE_COLUMNS))):
            rows.write.mode("append").partitionBy("version").option("maxRecordsPerFile", 1_000_000) \
                .parquet(self.part(name))
        self._write_records("meta", {r["version"]: [
            {"kind": "query", "content": "SELECT * FROM governed_source WHERE sale_date BETWEEN :start AND :end",
             "parameters": {"start": r["start"], "end": r["end"]}},
            {"kind": "schema", "content": SOURCE_COLUMNS}, {"kind": "catalog", "content": PUBLISHED_COLUMNS},
            {"kind": "policy", "content": POLICY}] for r in reports})
        self._hashes(versions).write.mode("append").partitionBy("version").parquet(self.part("files"))

        money = ("revenue_cents", "cost_cents", "profit_cents")
        stored = self._rows("published", versions)
        totals = stored.groupBy("version").agg(F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in money])
        figures = {r["version"]: {c: r[c] for c in ("rows", *money)} for r in totals.collect()}
        prints = {name: self._fingerprints(rows, columns) for name, rows, columns in (
            ("published", stored, PUBLISHED_COLUMNS), ("raw", extract, SOURCE_COLUMNS),
            ("files", self._rows("files", versions), FILE_COLUMNS))}
        manifests, entries = {}, {}
        for report in reports:
            version = report["version"]
            body = {"version": version, "created_at": dt.datetime.now(dt.timezone.utc).isoformat(),
                    "parameters": {"start": report["start"], "end": report["end"]},
                    "figures": figures.get(version, dict.fromkeys(("rows", *money), 0)),
                    **{name: own.get(version, NO_ROWS) for name, own in prints.items()}}
            body["signature"] = hmac_sha256_hex(self.keys.raw("manifest"), canonical_json_text(body))
            manifests[version] = [body]
            entries[version] = [{
                "version": version, "created_at": body["created_at"],
                "manifest_hash": hashlib.sha256(canonical_json_text(body).encode("utf-8")).hexdigest(),
                "rows": body["figures"]["rows"], "revenue_cents": body["figures"]["revenue_cents"]}]
        self._write_records("manifest", manifests)
        self._write_records("catalog", entries)

    def _fingerprints(self, rows: DataFrame, columns: list[str]) -> dict[str, dict]:
        """Per version the number of rows and their order-free fingerprint."""
        digests = rows.select("version", F.sha2(canonical_json(rows, columns), 256).alias("digest"))
        return {r["version"]: {"rows": r["rows"], "fingerprint": r["fingerprint"]}
                for r in digest_fingerprint(digests, by=("version",)).collect()}

    def _hashes(self, versions: list[str]) -> DataFrame:
        """(file, bytes, sha256, version) of every data, raw copy and description file as it is now."""
        parts = [f"{p}/version={v}" for v in versions for p in ("published", "raw", "meta")]
        parts = [p for p in parts if path_exists(self.spark, f"{self.root}/{p}")]
        if not parts:
            return self._rows("files", [])
        return files.file_hashes(self.spark, self.root, parts) \
            .withColumn("version", F.regexp_extract("file", "version=([^/]+)", 1))

    # -- verify and read ----------------------------------------------------
    def verify(self, version: str) -> list[tuple[str, bool, str]]:
        """Ordered integrity checks; each is (check, passed, detail). Stops at the first failure."""
        return self.verify_versions([version])[version]

    def verify_versions(self, versions: list[str]) -> dict[str, list[tuple[str, bool, str]]]:
        """The checks of ``verify`` for many versions in common passes over their files."""
        for version in versions:
            if not VERSION_NAME.match(version or ""):
                raise ValueError(f"version must match vNNNN, got {version!r}")
        manifests = {m["version"]: m for m in self._read_records(self.part("manifest"))}
        catalog = {c["version"]: c for c in self.catalog()}
        listed = self._rows("files", versions)
        then = listed.select("version", "file", F.col("sha256").alias("then"))
        now = self._hashes(versions).select("version", "file", F.col("sha256").alias("now"))
        missing, changed = F.col("now").isNull(), F.col("then") != F.col("now")
        compared = {r["version"]: r for r in then.join(now, ["version", "file"], "full_outer").groupBy("version").agg(
            F.min(F.when(missing, F.col("file"))).alias("missing"),
            F.min(F.when(F.col("then").isNull(), F.col("file"))).alias("unlisted"),
            F.min(F.when(changed, F.col("file"))).alias("changed")).collect()}
        lists = self._fingerprints(listed, FILE_COLUMNS)
        plain = decrypt_rows(self._rows("raw", versions), self.keys)
        opened = digest_fingerprint(plain.select("version", F.sha2("plain", 256).alias("digest")), by=("version",))
        sealed = plain.groupBy("version").agg(F.count_if(F.col("plain").isNull()).alias("closed"))
        raw = {r["version"]: r for r in opened.join(sealed, "version").collect()}

        def checks(version: str):
            body, entry, files_ = manifests.get(version), catalog.get(version), compared.get(version)
            yield "manifest_present", bool(body and entry), "manifest and catalog entry"
            yield "files_present", files_ is not None and files_["missing"] is None, \
                f"missing {files_['missing'] if files_ else 'all files'}"
            text = canonical_json_text(body)
            yield "manifest_matches_catalog", \
                hashlib.sha256(text.encode("utf-8")).hexdigest() == entry["manifest_hash"], ""
            unsigned = canonical_json_text({k: v for k, v in body.items() if k != "signature"})
            yield "signature_valid", hmac_sha256_hex(self.keys.raw("manifest"), unsigned) == body.get("signature"), ""
            yield "version_and_files_match", body["version"] == version and files_["unlisted"] is None \
                and lists.get(version, NO_ROWS) == body["files"], f"not listed: {files_['unlisted']}"
            yield "file_hashes_match", files_["changed"] is None, f"changed {files_['changed']}"
            own = raw.get(version, {"closed": 0, **NO_ROWS})
            yield "raw_copy_decrypts", not own["closed"], ""
            yield "raw_copy_matches", {k: own[k] for k in NO_ROWS} == body["raw"], ""

        results = {}
        for version in versions:
            results[version] = []
            for name, passed, detail in checks(version):
                results[version].append((name, bool(passed), "" if passed else detail))
                if not passed:
                    break
        return results

    def require_verified(self, *versions: str) -> None:
        for version, checks in self.verify_versions(list(versions)).items():
            for name, passed, detail in checks:
                if not passed:
                    raise VerificationFailed(f"{version}: {name} failed {detail}")

    def figures(self, versions: list[str]) -> dict[str, dict]:
        """Row count and money sums stored with each version, verified first."""
        self.require_verified(*versions)
        return {m["version"]: m["figures"] for m in self._read_records(self.part("manifest")) if m["version"] in versions}

    def read(self, version: str | None = None) -> DataFrame:
        """Verified rows of a version (default: the active one)."""
        version = version or self.active_version()
        if version is None:
            raise ValueError("no version has been published")
        if not VERSION_NAME.match(version):
            raise ValueError(f"version must match vNNNN, got {version!r}")
        if version not in {c["version"] for c in self.catalog()}:
            raise ValueError(f"unknown version {version}")
        self.require_verified(version)
        return self._rows("published", [version]).drop("version")

    def list_versions(self) -> DataFrame:
        """Rows, revenue, creation time and active flag per version (not verified)."""
        active = self.active_version()
        rows = [(c["version"], int(c["rows"]), int(c["revenue_cents"]),
                 dt.datetime.fromisoformat(c["created_at"]).astimezone(dt.timezone.utc)
                 .replace(tzinfo=None), c["version"] == active) for c in self.catalog()]
        return self.spark.createDataFrame(
            rows, "version string, rows bigint, revenue_cents bigint, created_at timestamp, "
                  "active boolean")

    def restore(self, version: str, role: str = "admin") -> DataFrame:
        """Verify, rebuild the serving table from the version, then make it active."""
        try:
            data = self.read(version)
            gen = files.new_generation(f"{self.root}/serving")
            data.select(F.lit(version).alias("version"), *PUBLISHED_COLUMNS) \
                .write.mode("errorifexists").parquet(f"{gen}/table")
            files.write_json_records(self.spark, [{"version": version}], f"{gen}/manifest")
            self._set_active(version)
        except Exception as exc:
            self.audit.append(role, "restore", "failed", {"version": version,
                                                          "error": str(exc)[:300]})
            raise
        self.audit.append(role, "restore", "ok", {"version": version})
        return self.serving()

    def serving(self) -> DataFrame | None:
        gen = files.latest_committed(self.spark, f"{self.root}/serving")
        return None if gen is None else self.spark.read.parquet(f"{gen}/table")


# ---------------------------------------------------------------- comparing order states

def completed_state(fact: DataFrame) -> DataFrame:
    """A published order state: completed orders and the compared columns."""
    return fact.where(F.col("status") == F.lit("completed")).select(
        "order_id", "sale_date", "category", "quantity", "revenue_cents", "cost_cents",
        "profit_cents")


def volume_alert(a: DataFrame, b: DataFrame, threshold_pct: float = ALERT_THRESHOLD_PCT
                 ) -> DataFrame:
    """Row and revenue change between two versions; alert when |row change| > threshold."""
    zero = F.lit(0).cast("bigint")
    sa = a.agg(F.count(F.lit(1)).alias("rows_a"),
               F.coalesce(F.sum("revenue_cents"), zero).alias("revenue_a"))
    sb = b.agg(F.count(F.lit(1)).alias("rows_b"),
               F.coalesce(F.sum("revenue_cents"), zero).alias("revenue_b"))
    both = sa.crossJoin(sb)
    pct = F.try_divide((F.col("rows_b") - F.col("rows_a")).cast("double") * 100.0,
                       F.col("rows_a").cast("double"))
    pct = F.when(F.col("rows_a") != 0, pct)
    return both.select("rows_a", "rows_b", "revenue_a", "revenue_b",
                       (F.col("revenue_b") - F.col("revenue_a")).alias("revenue_delta"),
                       pct.alias("row_change_pct"),
                       F.coalesce(F.abs(pct) > F.lit(threshold_pct), F.lit(False)).alias("alert"))


def source_upsert(source: DataFrame, batch: DataFrame, key: str = "order_id",
                  arrival: str = "arrival") -> DataFrame:
    """Insert new keys and overwrite existing ones; within the batch the last arrival wins."""
    from pyspark.sql import Window
    last = Window.partitionBy(key).orderBy(F.col(arrival).desc())
    newest = batch.withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1) \
        .select(*source.columns)
    return source.join(newest.select(key), key, "left_anti").unionByName(newest)


# ---------------------------------------------------------------- table-level jobs

def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_orders")


PUBLICATIONS = [("2024-01-01", "2024-06-30"), ("2024-01-01", "2024-12-31"),
                ("2023-01-01", "2023-01-31")]


def _published_store(spark: SparkSession, tables_dir: str) -> GovernedStore:
    """A fresh store after publishing the three example periods (refused ones skipped)."""
    store = GovernedStore(spark, work_dir(spark, "governed"))
    source = _source(spark, tables_dir)
    for start, end in PUBLICATIONS:
        try:
            store.publish(source, start, end)
        except PublicationRefused:
            continue
    return store


@table_job
def governance_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return governance_gate(_source(spark, tables_dir))


@table_job
def pseudonymize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_pseudonyms(_source(spark, tables_dir), EXAMPLE_KEYS)


@table_job
def minimize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minimize(_source(spark, tables_dir), EXAMPLE_KEYS)


@table_job
def publish_version_job(spark: SparkSession, tables_dir: str, start: str = "2024-01-01",
                        end: str = "2025-12-31") -> DataFrame:
    """Publish one period into a fresh store; a refused publication returns no rows."""
    store = GovernedStore(spark, work_dir(spark, "governed"))
    source = _source(spark, tables_dir)
    try:
        version = store.publish(source, start, end)
    except PublicationRefused:
        return minimize(source.limit(0), EXAMPLE_KEYS)
    return store.read(version)


@table_job
def published_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An order-free content identity of the publishable rows, summed where the rows are."""
    return content_fingerprint(minimize(_source(spark, tables_dir), EXAMPLE_KEYS))


@table_job
def table_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-free identity of the minimised rows: SHA-256 over their sorted row digests."""
    from ledgerlake.operators.fingerprint import sorted_digest_fingerprint
    rows, digest = sorted_digest_fingerprint(minimize(_source(spark, tables_dir), EXAMPLE_KEYS))
    return spark.createDataFrame([(rows, digest)], "rows bigint, fingerprint string")


@table_job
def encrypt_raw_copy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seal every source row, then prove the round trip: decrypted text hashes as the original."""
    source = _source(spark, tables_dir)
    sealed = encrypt_rows(source, EXAMPLE_KEYS, ["order_id"])
    original = source.select("order_id", F.sha2(canonical_json(source), 256).alias("digest"))
    opened = decrypt_rows(sealed, EXAMPLE_KEYS).select(
        "order_id", "sealed", F.sha2("plain", 256).alias("decrypted_digest"))
    return opened.join(original, "order_id").select(
        "order_id", "sealed", "digest", (F.col("digest") == F.col("decrypted_digest"))
        .alias("round_trip_ok"))


@table_job
def build_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, sizes and hashes recorded in the signed manifest of each published version."""
    store = _published_store(spark, tables_dir)
    signed = [(m["version"], int(m["figures"]["rows"]), m["signature"]) for m in store._read_records(store.part("manifest"))]
    listed = store._rows("files", [version for version, _, _ in signed])
    return listed.join(F.broadcast(spark.createDataFrame(signed, "version string, rows bigint, signature string")), "version")


@table_job
def verify_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _published_store(spark, tables_dir)
    found = store.verify_versions([e["version"] for e in store.catalog()])
    rows = [(version, *check) for version, checks in found.items() for check in checks]
    return spark.createDataFrame(rows, "version string, check string, passed boolean, "
                                       "detail string")


def calendar_months(first: str, last: str) -> list[tuple[str, str]]:
    """First and last day of every month from ``first`` to ``last`` (both ``YYYY-MM``)."""
    (year, month), end, found = map(int, first.split("-")), last, []
    while f"{year:04d}-{month:02d}" <= end:
        days = calendar.monthrange(year, month)[1]
        found.append((f"{year:04d}-{month:02d}-01", f"{year:04d}-{month:02d}-{days:02d}"))
        year, month = (year, month + 1) if month < 12 else (year + 1, 1)
    return found


def monthly_version_report(store: GovernedStore, source: DataFrame, first: str = "2024-01",
                           last: str = "2025-12") -> DataFrame:
    """Publish every month as its own version and report its figures; a blocked month has none."""
    reports = store.publish_periods(source, calendar_months(first, last))
    figures = store.figures([r["version"] for r in reports if r["version"]])
    rows = []
    for r in reports:
        own = figures.get(r["version"], {})
        rows.append((r["start"][:7], r["source_rows"], r["invalid_rows"], r["version"],
                     *(own.get(c) for c in ("rows", "revenue_cents", "cost_cents", "profit_cents"))))
    return store.spark.createDataFrame(rows, "month string, source_rows bigint, invalid_rows bigint, version string, "
                                             "completed_orders bigint, revenue_cents bigint, cost_cents bigint, "
                                             "profit_cents bigint")


@table_job
def monthly_version_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the months of two years into a fresh store and report each of them."""
    store = GovernedStore(spark, work_dir(spark, "monthly-versions"))
    return monthly_version_report(store, _source(spark, tables_dir))


@table_job
def list_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _published_store(spark, tables_dir).list_versions()


@table_job
def read_version_job(spark: SparkSession, tables_dir: str, version: str | None = None
                     ) -> DataFrame:
    return _published_store(spark, tables_dir).read(version)


@table_job
def restore_version_job(spark: SparkSession, tables_dir: str, version: str = "v0001"
                        ) -> DataFrame:
    return _published_store(spark, tables_dir).restore(version)


def _order_states(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """A: latest state up to the middle sequence; B: latest state over the whole log."""
    from ledgerlake.operators.changelog import latest_per_key
    from ledgerlake.operators.stats import kth_value
    events = read_table(spark, tables_dir, "order_events")
    n = events.count()
    middle = kth_value(events, "event_seq", n // 2)
    a = completed_state(latest_per_key(events.where(F.col("event_seq") <= F.lit(middle))))
    b = completed_state(latest_per_key(events))
    return a, b


@table_job
def version_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlake.operators.compare import version_diff
    a, b = _order_states(spark, tables_dir)
    return version_diff(a, b, "order_id")


@table_job
def key_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlake.operators.compare import key_sets
    a, b = _order_states(spark, tables_dir)
    return key_sets(a, b, "order_id")


@table_job
def volume_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, b = _order_states(spark, tables_dir)
    return volume_alert(a, b)
