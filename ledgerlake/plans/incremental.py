"""Incremental loading of an order change log into a current-state fact.

Each run reads the next page of events after the committed cursor, gates it
with the change-log rules, reduces it to the newest image per order, merges it
into the fact (a stored order is replaced only by a strictly newer event) and
recomputes the daily summary from the whole fact. Fact, summary and cursor
are written together as one new generation whose manifest is written last;
readers take the newest generation with a manifest, so a failed run changes
nothing. Every run, failed ones included, appends a run record.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from ledgerlake.operators import changelog as cl
from ledgerlake.operators.rules import Rule, collect_counts, reasons
from ledgerlake.sources import files
from ledgerlake.sources.tables import read_table, require_columns, stored_table
from ledgerlake.session import table_job, work_dir

#: Events that one run reads unless told otherwise.
PAGE = 100
RUN_SCHEMA = StructType([
    StructField("run_no", LongType()), StructField("run_id", StringType()),
    StructField("started_at", TimestampType()), StructField("ended_at", TimestampType()),
    StructField("status", StringType()), StructField("attempts", LongType()),
    StructField("events_read", LongType()), StructField("orders_changed", LongType()),
    StructField("cursor_before", LongType()), StructField("cursor_after", LongType()),
    StructField("backlog", LongType()), StructField("duration_seconds", DoubleType()),
    StructField("error", StringType())])


class RunFailed(RuntimeError):
    """A run was refused or its page broke a rule; the committed state is unchanged."""


class PageRejected(RunFailed):
    """A page broke a quality rule: the log, not the run, has to be mended."""


class IncrementalLoader:
    """Fact, daily summary, cursor and run history kept under one folder."""

    def __init__(self, spark: SparkSession, root: str, initial_cursor: int = 0):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state_root = f"{self.root}/state"
        self.runs_path = f"{self.root}/runs"
        self._runs = 0
        self._gen = None
        self._initial = initial_cursor
        self._cursor = initial_cursor

    # -- committed state --------------------------------------------------
    def _refresh(self) -> None:
        gen = files.latest_committed(self.spark, self.state_root)
        self._gen = gen
        self._cursor = self._initial if gen is None else int(
            files.read_json_records(self.spark, f"{gen}/manifest")[0]["cursor"])
        # A restarted loader goes on counting where the stored runs end.
        self._runs = max(self._runs, self.runs().agg(F.max("run_no")).first()[0] or 0)

    @property
    def cursor(self) -> int:
        return self._cursor

    def fact(self) -> DataFrame | None:
        return None if self._gen is None else self.spark.read.parquet(f"{self._gen}/fact")

    def fact_or_empty(self, schema_source: DataFrame) -> DataFrame:
        fact = self.fact()
        if fact is not None:
            return fact
        empty = cl.to_fact_rows(schema_source.limit(0))
        return empty

    def summary(self) -> DataFrame | None:
        return None if self._gen is None else self.spark.read.parquet(f"{self._gen}/summary")

    def runs(self) -> DataFrame:
        stored = stored_table(self.spark, self.runs_path, RUN_SCHEMA)
        return self.spark.createDataFrame([], RUN_SCHEMA) if stored is None else stored

    # -- one run ----------------------------------------------------------
    def _record(self, **fields) -> None:
        self._runs += 1
        row = {name: None for name in RUN_SCHEMA.fieldNames()}
        row.update(fields)
        row["run_no"] = self._runs
        self.spark.createDataFrame([tuple(row[n] for n in RUN_SCHEMA.fieldNames())], RUN_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.runs_path)

    def run(self, events: DataFrame, limit: int = PAGE, after: int | None = None) -> dict:
        """One run; returns its record.

        A failed run is recorded and raises: ``PageRejected`` for a page that
        breaks a rule, ``RunFailed`` for a refused start, and any technical
        error as it came.
        """
        if self._gen is None and self._runs == 0:
            self._refresh()
        started = time.time()
        run_id = uuid.uuid4().hex
        before = self._cursor
        start_from = before if after is None else after
        base = dict(run_id=run_id, attempts=1, cursor_before=before,
                    started_at=_ts(started))
        try:
            require_columns(events, cl.EVENT_COLUMNS)
            cl.check_page_args(start_from, limit)
            if start_from > before:
                raise RunFailed(f"start {start_from} is beyond the committed cursor {before}")
            top = cl.high_water_mark(events).first()["top"]
            if top < before:
                raise RunFailed(f"log top {top} is below the committed cursor {before}")
            page = cl.cursor_page(events, start_from, limit).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                stats = page.agg(F.count(F.lit(1)).alias("n"), F.max("event_seq").alias("last")) \
                    .first()
                counts = collect_counts(cl.event_log_gate(page))
                if any(counts.values()):
                    broken = {k: v for k, v in counts.items() if v}
                    raise PageRejected(f"page breaks rules: {broken}")
                latest = cl.latest_per_key(page).persist(StorageLevel.MEMORY_AND_DISK)
                previous = self.fact()
                if previous is None:
                    changed = latest.count()
                else:
                    stored = previous.select("order_id", F.col("event_seq").alias("_old"))
                    changed = latest.join(stored, "order_id", "left").where(
                        F.col("_old").isNull() | (F.col("event_seq") > F.col("_old"))).count()
                merged = cl.versioned_upsert(previous, latest)
                new_cursor = max(before, stats["last"] or before)
                gen = files.new_generation(self.state_root)
                merged.drop("action").write.parquet(f"{gen}/fact")
                latest.unpersist()
                fact = self.spark.read.parquet(f"{gen}/fact")
                cl.daily_summary(fact).write.parquet(f"{gen}/summary")
                files.write_json_records(self.spark, [{"cursor": new_cursor, "run_id": run_id,
                                                       "events_read": stats["n"]}],
                                         f"{gen}/manifest")
            finally:
                page.unpersist()
        except Exception as exc:
            self._record(**base, ended_at=_ts(time.time()), status="failed", events_read=0,
                         orders_changed=0, duration_seconds=time.time() - started,
                         error=str(exc)[:500])
            raise
        self._gen, self._cursor = gen, new_cursor
        self._record(**base, ended_at=_ts(time.time()), status="success",
                     events_read=stats["n"], orders_changed=changed, cursor_after=new_cursor,
                     backlog=top - new_cursor, duration_seconds=time.time() - started)
        self._export(gen)
        return {"events_read": stats["n"], "orders_changed": changed, "cursor": new_cursor,
                "top": top}

    def apply_events(self, batch: DataFrame, tag: str) -> dict:
        """Gate a batch of events and merge it, committing a new generation.

        Used for streamed micro-batches: events are not filtered on the cursor
        (files may arrive out of order); the strictly-newer guard makes a
        re-delivered batch harmless, and a tag already committed is skipped.
        """
        self._refresh()
        if self._gen is not None:
            last = files.read_json_records(self.spark, f"{self._gen}/manifest")[0]
            if last.get("tag") == tag:
                return {"events_read": 0, "orders_changed": 0, "cursor": self._cursor}
        require_columns(batch, cl.EVENT_COLUMNS)
        counts = collect_counts(cl.event_log_gate(batch))
        broken = {k: v for k, v in counts.items() if v}
        if broken:
            raise PageRejected(f"batch {tag} breaks rules: {broken}")
        latest = cl.latest_per_key(batch).persist(StorageLevel.MEMORY_AND_DISK)
        merged = cl.versioned_upsert(self.fact(), latest)
        stats = batch.agg(F.count(F.lit(1)).alias("n"), F.max("event_seq").alias("last")).first()
        gen = files.new_generation(self.state_root)
        merged.write.parquet(f"{gen}/fact_actions")
        written = self.spark.read.parquet(f"{gen}/fact_actions")
        written.drop("action").write.parquet(f"{gen}/fact")
        changed = written.where(F.col("action") != "keep").count()
        fact = self.spark.read.parquet(f"{gen}/fact")
        cl.daily_summary(fact).write.parquet(f"{gen}/summary")
        cursor = max(self._cursor, stats["last"] or 0)
        files.write_json_records(self.spark, [{"cursor": cursor, "tag": tag,
                                               "events_read": stats["n"]}], f"{gen}/manifest")
        latest.unpersist()
        self._gen, self._cursor = gen, cursor
        return {"events_read": stats["n"], "orders_changed": changed, "cursor": cursor}

    def _export(self, gen: str) -> None:
        # Exports follow the commit; the committed generation stays valid if they fail.
        fact = self.spark.read.parquet(f"{gen}/fact")
        files.write_csv(self.spark.read.parquet(f"{gen}/summary"), f"{gen}/export/summary_csv",
                        ["sale_date", "category"])
        files.write_json_frame(cl.state_kpis(fact, self._cursor), f"{gen}/export/state_json")

    def catch_up(self, events: DataFrame, limit: int = PAGE) -> int:
        """Run until the cursor reaches the log's top or a page is rejected; returns runs made."""
        self._refresh()
        made = 0
        top = cl.high_water_mark(events).first()["top"]
        while self._cursor < top:
            made += 1
            try:
                self.run(events, limit)
            except PageRejected:
                break
        return made

    def backfill(self, events: DataFrame, limit: int = PAGE) -> int:
        """Reach the state of ``catch_up`` with one distributed pass instead of one job per page.

        Every pending event gets its position after the cursor (consecutive
        numbering, no single task), hence its page; the first page holding a
        rule-breaking event is found with one aggregate; all earlier pages are
        reduced and merged in one shuffle. Because pages follow the sequence,
        every order of a page is newer than anything stored before it, so a
        page's changed orders are its distinct orders. One run record per page
        (and one for the failing page) is appended, and fact, summary and
        cursor are committed once. Returns the number of run records.
        """
        from ledgerlake.operators.stats import consecutive_numbers
        self._refresh()
        require_columns(events, cl.EVENT_COLUMNS)
        cl.check_page_args(self._cursor, limit)
        started = time.time()
        before = self._cursor
        top = cl.high_water_mark(events).first()["top"]
        if top < before:
            raise RunFailed(f"log top {top} is below the committed cursor {before}")
        pending = events.where(F.col("event_seq") > F.lit(before))
        broken = F.lit(False)
        for rule in cl.event_rules():
            broken = broken | F.coalesce(rule.violation, F.lit(False))
        # The first rule-breaking event fixes the failing page: its rank after
        # the cursor is one count. Only the events of earlier pages need numbering.
        bad_seq = pending.where(broken).agg(F.min("event_seq")).first()[0]
        bad_page = None
        if bad_seq is not None:
            rank = pending.where(F.col("event_seq") <= F.lit(bad_seq)).count()
            bad_page = (rank - 1) // limit
            if bad_page == 0:
                pending = pending.where(F.lit(False))
            else:
                from ledgerlake.operators.stats import kth_value
                edge = kth_value(pending, "event_seq", bad_page * limit - 1)
                pending = pending.where(F.col("event_seq") <= F.lit(edge))
        pending = pending.checkpoint()
        paged = consecutive_numbers(pending, "event_seq", start=0, out="_pos") \
            .withColumn("_page", F.floor(F.col("_pos") / F.lit(limit)).cast("bigint"))
        paged = paged.checkpoint()
        repeated = paged.groupBy("_page", "event_seq").agg(F.count(F.lit(1)).alias("_n")) \
            .where(F.col("_n") > 1).agg(F.min("_page")).first()[0]
        candidates = [p for p in (bad_page, repeated) if p is not None]
        first_bad = min(candidates) if candidates else None
        good = paged if first_bad is None else paged.where(F.col("_page") < F.lit(first_bad))
        pages = good.groupBy("_page").agg(
            F.count(F.lit(1)).alias("events_read"),
            F.countDistinct("order_id").alias("orders_changed"),
            F.max("event_seq").alias("cursor_after"))
        pages = pages.checkpoint()
        # Only the page count and the last cursor reach the driver.
        summary = pages.agg(F.count(F.lit(1)).alias("k"), F.max("cursor_after").alias("c")).first()
        good_pages, cursor = summary["k"], summary["c"] if summary["c"] is not None else before
        previous = pages.select((F.col("_page") + 1).alias("_page"),
                                F.col("cursor_after").alias("_prev"))
        first_run = self._runs + 1
        now, elapsed = _ts(time.time()), time.time() - started
        success = pages.join(previous, "_page", "left").select(
            (F.lit(first_run) + F.col("_page")).cast("bigint").alias("run_no"),
            F.concat(F.lit(uuid.uuid4().hex + "-"), F.col("_page").cast("string")).alias("run_id"),
            F.lit(_ts(started)).alias("started_at"), F.lit(now).alias("ended_at"),
            F.lit("success").alias("status"), F.lit(1).cast("bigint").alias("attempts"),
            "events_read", "orders_changed",
            F.coalesce(F.col("_prev"), F.lit(before)).cast("bigint").alias("cursor_before"),
            "cursor_after", (F.lit(top) - F.col("cursor_after")).alias("backlog"),
            F.lit(elapsed).alias("duration_seconds"), F.lit(None).cast("string").alias("error"))
        runs = success
        if first_bad is not None:
            failed = self.spark.createDataFrame([(
                first_run + good_pages, uuid.uuid4().hex, _ts(started), now, "failed", 1, 0, 0,
                cursor, None, None, elapsed, f"page {first_bad} breaks rules")], RUN_SCHEMA)
            runs = runs.unionByName(failed)
        if good_pages:
            merged = cl.versioned_upsert(self.fact(), cl.latest_per_key(
                good.drop("_pos", "_page")))
            gen = files.new_generation(self.state_root)
            merged.drop("action").write.parquet(f"{gen}/fact")
            fact = self.spark.read.parquet(f"{gen}/fact")
            cl.daily_summary(fact).write.parquet(f"{gen}/summary")
            files.write_json_records(self.spark, [{"cursor": cursor, "pages": good_pages}],
                                     f"{gen}/manifest")
            self._gen, self._cursor = gen, cursor
        # Run records follow the commit, as in page-by-page runs.
        runs.select(*RUN_SCHEMA.fieldNames()).write.mode("append").parquet(self.runs_path)
        self._runs = first_run - 1 + good_pages + (first_bad is not None)
        if good_pages:
            self._export(self._gen)
        return good_pages + (first_bad is not None)

    def catch_up_past_defects(self, events: DataFrame, limit: int = PAGE) -> int:
        """Merge every clean page after the cursor and set failing pages aside; returns the pages read.

        A page with one rule-breaking event is kept out whole and the cursor
        still moves past it. Its events are stored with the rules they broke, in
        the same commit as fact, summary and cursor, so a restart reads neither
        clean nor failing pages again. A repeated sequence number fails every
        page that it occurs on.
        """
        from ledgerlake.operators.stats import consecutive_numbers
        self._refresh()
        require_columns(events, cl.EVENT_COLUMNS)
        cl.check_page_args(self._cursor, limit)
        started, before = time.time(), self._cursor
        pending = events.where(F.col("event_seq") > F.lit(before))
        repeated = pending.groupBy("event_seq").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1") \
            .select("event_seq", F.lit(True).alias("_repeated"))
        rules = [*cl.event_rules(), Rule("repeated_seq", F.col("_repeated"))]
        judged = pending.join(repeated, "event_seq", "left").select(*cl.EVENT_COLUMNS, reasons(rules).alias("reasons"))
        page = F.floor(F.col("_pos") / F.lit(limit)).cast("bigint")
        # A window holds one page, so at most ``limit`` events.
        clean = F.max("reasons").over(Window.partitionBy("page")) == ""
        paged = consecutive_numbers(judged.checkpoint(), "event_seq", start=0, out="_pos") \
            .withColumn("page", page).drop("_pos").withColumn("clean", clean).checkpoint()
        pages = paged.groupBy("page", "clean").agg(
            F.count(F.lit(1)).alias("read"), F.countDistinct("order_id").alias("orders"),
            F.max("event_seq").alias("cursor_after")).checkpoint()
        total = pages.agg(F.count(F.lit(1)).alias("pages"), F.max("cursor_after").alias("cursor")).first()
        if not total["pages"]:
            return 0
        gen = files.new_generation(self.state_root)
        latest = cl.latest_per_key(paged.where("clean").select(*cl.EVENT_COLUMNS))
        cl.versioned_upsert(self.fact(), latest).drop("action").write.parquet(f"{gen}/fact")
        cl.daily_summary(self.spark.read.parquet(f"{gen}/fact")).write.parquet(f"{gen}/summary")
        paged.where("NOT clean").drop("clean").write.parquet(f"{gen}/set_aside")
        files.write_json_records(self.spark, [{"cursor": total["cursor"], "pages": total["pages"]}],
                                 f"{gen}/manifest")
        first_run, ended = self._runs + 1, time.time()
        previous = pages.select((F.col("page") + 1).alias("page"), F.col("cursor_after").alias("cursor_before"))
        none = F.lit(0).cast("bigint")
        pages.join(previous, "page", "left").select(
            (F.col("page") + first_run).alias("run_no"),
            F.concat(F.lit(uuid.uuid4().hex + "-"), F.col("page").cast("string")).alias("run_id"),
            F.lit(_ts(started)).alias("started_at"), F.lit(_ts(ended)).alias("ended_at"),
            F.when(F.col("clean"), "success").otherwise("failed").alias("status"),
            F.lit(1).cast("bigint").alias("attempts"),
            F.when(F.col("clean"), F.col("read")).otherwise(none).alias("events_read"),
            F.when(F.col("clean"), F.col("orders")).otherwise(none).alias("orders_changed"),
            F.coalesce("cursor_before", F.lit(before)).cast("bigint").alias("cursor_before"), "cursor_after",
            (F.lit(total["cursor"]) - F.col("cursor_after")).alias("backlog"),
            F.lit(ended - started).alias("duration_seconds"),
            F.when(~F.col("clean"), "page set aside").alias("error")).write.mode("append").parquet(self.runs_path)
        self._gen, self._cursor = gen, total["cursor"]
        self._runs += total["pages"]
        self._export(gen)
        return total["pages"]

    def set_aside(self) -> DataFrame | None:
        """All events kept out by ``catch_up_past_defects``, with their page and the rules they broke."""
        try:
            return self.spark.read.parquet(f"{self.state_root}/*/set_aside")
        except AnalysisException:  # no such run yet
            return None


def _ts(seconds: float):
    import datetime as dt
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


# ---------------------------------------------------------------- table-level jobs

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events")


def _caught_up(spark: SparkSession, tables_dir: str, limit: int = PAGE):
    events = _events(spark, tables_dir)
    loader = IncrementalLoader(spark, work_dir(spark, "incremental"))
    loader.backfill(events, limit)
    return loader, events


@table_job
def incremental_catch_up_job(spark: SparkSession, tables_dir: str, limit: int = PAGE) -> DataFrame:
    """The order fact after pages of ``limit`` events, up to the first page that breaks a rule."""
    loader, events = _caught_up(spark, tables_dir, limit)
    return loader.fact_or_empty(events)


@table_job
def run_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    loader, _ = _caught_up(spark, tables_dir)
    return loader.runs().select("run_no", "status", "events_read", "orders_changed",
                                "cursor_before", "cursor_after", "backlog")


@table_job
def daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    loader, events = _caught_up(spark, tables_dir)
    return cl.daily_summary(loader.fact_or_empty(events))


@table_job
def state_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    loader, events = _caught_up(spark, tables_dir)
    return cl.state_kpis(loader.fact_or_empty(events), loader.cursor)


@table_job
def replay_job(spark: SparkSession, tables_dir: str, from_seq: int = 0) -> DataFrame:
    """After catching up, re-run from an earlier sequence; applied events change nothing."""
    loader, events = _caught_up(spark, tables_dir)
    before = loader.cursor
    schema = "status string, events_read bigint, orders_changed bigint, " \
             "cursor_before bigint, cursor_after bigint"
    if from_seq > before:
        raise RunFailed(f"replay start {from_seq} is beyond the cursor {before}")
    try:
        out = loader.run(events, cl.MAX_LIMIT, after=from_seq)
        row = ("success", out["events_read"], out["orders_changed"], before, out["cursor"])
    except PageRejected:
        row = ("failed", 0, 0, before, None)
    return spark.createDataFrame([row], schema)


@table_job
def incremental_load_job(spark: SparkSession, tables_dir: str, after: int = 0,
                         limit: int = PAGE) -> DataFrame:
    """One run from an empty fact; a page that breaks a rule leaves it empty."""
    events = _events(spark, tables_dir)
    loader = IncrementalLoader(spark, work_dir(spark, "incremental-one"), initial_cursor=after)
    try:
        loader.run(events, limit)
    except PageRejected:
        return cl.to_fact_rows(events.limit(0))
    return loader.fact()


@table_job
def event_log_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.event_log_gate(_events(spark, tables_dir))


@table_job
def high_water_mark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.high_water_mark(_events(spark, tables_dir))


@table_job
def cursor_page_job(spark: SparkSession, tables_dir: str, after: int = 0,
                    limit: int = PAGE) -> DataFrame:
    return cl.cursor_page(_events(spark, tables_dir), after, limit)


@table_job
def normalize_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.normalize_categories(_events(spark, tables_dir))


@table_job
def latest_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.latest_per_key(_events(spark, tables_dir))


@table_job
def recent_runs_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n most recent load runs, newest first, ties broken by run id."""
    runs = read_table(spark, tables_dir, "load_runs")
    return runs.orderBy(F.col("started_at").desc(), F.col("run_id").asc()).limit(n)


@table_job
def versioned_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest images of the later part of the log into the state of the earlier part.

    The state covers events up to the sequence at the middle position, the
    batch every event from the quarter position on, so the two overlap.
    """
    from ledgerlake.operators.stats import order_statistics
    events = _events(spark, tables_dir)
    n = events.count()
    values = events.select(F.lit("seq").alias("g"), F.col("event_seq").alias("v"))
    picks = order_statistics(values, {"seq": sorted({n // 2, n // 4})}, sizes={"seq": n})
    middle, quarter = picks[("seq", n // 2)], picks[("seq", n // 4)]
    state = cl.latest_per_key(events.where(F.col("event_seq") <= F.lit(middle)))
    batch = cl.latest_per_key(events.where(F.col("event_seq") >= F.lit(quarter)))
    return cl.versioned_upsert(state, batch)


@table_job
def current_daily_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue by category over the newest image of every order, no rule applied.

    A reporting view of the whole change log that does not wait for a clean
    page: the latest image per order, completed ones summed per day and category.
    """
    return cl.daily_summary(cl.latest_per_key(_events(spark, tables_dir)))


def append_batch_once(spark: SparkSession, log_root: str, batch: DataFrame, batch_name: str,
                      order_col: str = "position") -> int:
    """Append a named batch of order images to a change log; a known name adds nothing.

    Sequence numbers continue from the log's top in ``order_col`` order. The
    log is partitioned by batch name, so the name check prunes to one folder.
    Returns the number of events appended.
    """
    from ledgerlake.operators.stats import consecutive_numbers
    images = [c for c in cl.EVENT_COLUMNS if c != "event_seq"]
    require_columns(batch.select(*images, order_col), images + [order_col])
    log = stored_table(spark, log_root)
    if log is not None:
        if log.where(F.col("batch_id") == F.lit(batch_name)).limit(1).count():
            return 0
        top = cl.high_water_mark(log).first()["top"]
    else:
        top = 0
    numbered = consecutive_numbers(batch, order_col, start=top + 1, out="event_seq")
    rows = numbered.select(*cl.EVENT_COLUMNS).withColumn("batch_id", F.lit(batch_name))
    rows.write.mode("append").partitionBy("batch_id").parquet(log_root)
    return spark.read.parquet(log_root).where(F.col("batch_id") == F.lit(batch_name)).count()


@table_job
def incremental_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catch-up fact reached in one distributed pass."""
    events = _events(spark, tables_dir)
    loader = IncrementalLoader(spark, work_dir(spark, "incremental-backfill"))
    loader.backfill(events)
    return loader.fact_or_empty(events)


@table_job
def catch_up_from_clean_pages_job(spark: SparkSession, tables_dir: str, limit: int = PAGE) -> DataFrame:
    """The order fact from all clean pages of the change log; failing pages are set aside."""
    events = _events(spark, tables_dir)
    loader = IncrementalLoader(spark, work_dir(spark, "incremental-clean-pages"))
    loader.catch_up_past_defects(events, limit)
    return loader.fact_or_empty(events)
