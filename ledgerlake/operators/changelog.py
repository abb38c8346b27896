"""Change-log operators: paging by sequence, latest image per key, versioned merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import discount_above_gross, with_money_metrics
from ledgerlake.functions.numbers import is_zoned_timestamp, iso_date
from ledgerlake.functions.text import is_blank, normalize_label
from ledgerlake.operators.rules import Rule, any_null, repeated_key_rows, violation_counts

EVENT_COLUMNS = ["event_seq", "order_id", "sale_date", "category", "quantity",
                 "unit_price_cents", "unit_cost_cents", "discount_cents", "status", "changed_at"]
FACT_COLUMNS = ["order_id", "event_seq", "sale_date", "category", "quantity",
                "unit_price_cents", "unit_cost_cents", "discount_cents", "status", "changed_at",
                "revenue_cents", "cost_cents", "profit_cents"]
STATUSES = ("completed", "pending", "cancelled")
MAX_LIMIT = 10_000
INTEGER_LIMIT = 1_000_000_000
GROSS_LIMIT = 1_000_000_000_000
EVENT_RULE_ORDER = ["missing_value", "repeated_seq", "integer_above_limit", "not_positive",
                    "negative_money", "discount_above_gross", "gross_above_limit",
                    "cost_above_limit", "status_outside_domain", "blank_category",
                    "invalid_sale_date", "timestamp_without_zone"]


def high_water_mark(events: DataFrame) -> DataFrame:
    """One row: top = the largest event_seq, 0 for an empty log."""
    return events.agg(F.coalesce(F.max("event_seq"), F.lit(0).cast("bigint")).alias("top"))


def check_page_args(after: int, limit: int | None) -> None:
    if after is None or after < 0:
        raise ValueError(f"cursor must be >= 0, got {after}")
    if limit is not None and not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be within 1..{MAX_LIMIT}, got {limit}")


def cursor_page(events: DataFrame, after: int = 0, limit: int | None = 100) -> DataFrame:
    """Events with event_seq > after in sequence order, at most ``limit`` of them.

    Plans as a pushed-down filter plus a per-partition top-k (TakeOrderedAndProject).
    """
    check_page_args(after, limit)
    page = events.where(F.col("event_seq") > F.lit(after)).orderBy("event_seq")
    return page.limit(limit) if limit is not None else page


def _when_present(cols: list[str], cond: Column) -> Column:
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return F.when(present, cond)


def event_rules() -> list[Rule]:
    c = F.col
    ints = ["event_seq", "order_id", "quantity", "unit_price_cents", "unit_cost_cents",
            "discount_cents"]
    above = F.lit(False)
    for name in ints:
        above = above | ~c(name).between(-INTEGER_LIMIT, INTEGER_LIMIT)
    return [
        Rule("missing_value", any_null(EVENT_COLUMNS)),
        Rule("integer_above_limit", _when_present(ints, above)),
        Rule("not_positive", _when_present(["event_seq", "order_id", "quantity"],
                                           (c("event_seq") <= 0) | (c("order_id") <= 0)
                                           | (c("quantity") <= 0))),
        Rule("negative_money", _when_present(
            ["unit_price_cents", "unit_cost_cents", "discount_cents"],
            (c("unit_price_cents") < 0) | (c("unit_cost_cents") < 0) | (c("discount_cents") < 0))),
        Rule("discount_above_gross", discount_above_gross(c("quantity"), c("unit_price_cents"),
                                                          c("discount_cents"))),
        Rule("gross_above_limit", _when_present(["quantity", "unit_price_cents"], F.coalesce(
            F.try_multiply(c("quantity"), c("unit_price_cents")) > GROSS_LIMIT, F.lit(True)))),
        Rule("cost_above_limit", _when_present(["quantity", "unit_cost_cents"], F.coalesce(
            F.try_multiply(c("quantity"), c("unit_cost_cents")) > GROSS_LIMIT, F.lit(True)))),
        Rule("status_outside_domain", ~c("status").isin(*STATUSES)),
        Rule("blank_category", is_blank(c("category"))),
        Rule("invalid_sale_date", _when_present(["sale_date"], iso_date(c("sale_date")).isNull())),
        Rule("timestamp_without_zone",
             _when_present(["changed_at"], ~is_zoned_timestamp(c("changed_at")))),
    ]


def event_log_gate(events: DataFrame) -> DataFrame:
    """(rule, violations) for all twelve change-log rules, zeros included."""
    repeated = repeated_key_rows(events, ["event_seq"])
    counts = violation_counts(events, event_rules(), extra={"repeated_seq": repeated})
    order = {code: i for i, code in enumerate(EVENT_RULE_ORDER)}
    pos = F.create_map(*[x for code, i in order.items() for x in (F.lit(code), F.lit(i))])
    # One row per rule: sort inside a single partition, no range-partitioning pass.
    return counts.select("rule", "violations", pos[F.col("rule")].alias("_o")) \
        .coalesce(1).sortWithinPartitions("_o").drop("_o")


def to_fact_rows(images: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed fact rows: ISO date, normalised category, money figures; ``keep`` names further columns."""
    typed = images.withColumns({"sale_date": iso_date(F.col("sale_date")),
                                "category": normalize_label(F.col("category"))})
    return with_money_metrics(typed).select(*FACT_COLUMNS, *(keep or []))


def latest_per_key(events: DataFrame, key: str = "order_id", seq: str = "event_seq") -> DataFrame:
    """The whole row with the highest sequence per key, as typed fact rows.

    ``row_number() == 1`` lets Catalyst insert a partial group limit before
    the shuffle, so each map task forwards at most one image per key.
    """
    newest = Window.partitionBy(key).orderBy(F.col(seq).desc())
    latest = events.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1) \
        .drop("_r")
    return to_fact_rows(latest)


def versioned_upsert(state: DataFrame | None, batch: DataFrame, key: str = "order_id",
                     seq: str = "event_seq") -> DataFrame:
    """Merge current images into a fact; a stored row is replaced only by a strictly newer one.

    Returns the merged rows with ``action`` = insert, update or keep.
    """
    cols = [c for c in FACT_COLUMNS if c != key]
    b = batch.select(key, F.struct(*cols).alias("_b"))
    if state is None:
        return b.select(key, "_b.*", F.lit("insert").alias("action"))
    s = state.select(key, F.struct(*cols).alias("_s"))
    joined = s.join(b, key, "full_outer")
    action = F.when(F.col("_s").isNull(), "insert").when(F.col("_b").isNull(), "keep") \
        .when(F.col(f"_b.{seq}") > F.col(f"_s.{seq}"), "update").otherwise("keep")
    chosen = F.when(action.isin("insert", "update"), F.col("_b")).otherwise(F.col("_s"))
    return joined.select(key, chosen.alias("_row"), action.alias("action")) \
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in cols], "action")


def daily_summary(fact: DataFrame) -> DataFrame:
    """Completed orders per business day and category, with the three money sums."""
    zero = F.lit(0).cast("bigint")
    return fact.where(F.col("status") == F.lit("completed")).groupBy("sale_date", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.coalesce(F.sum(c), zero).alias(c) for c in ("revenue_cents", "cost_cents",
                                                         "profit_cents")])


def state_kpis(fact: DataFrame, cursor: int) -> DataFrame:
    """One row: all orders, completed orders, their money sums, and the cursor."""
    done = F.col("status") == F.lit("completed")
    zero = F.lit(0).cast("bigint")
    return fact.agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(done).cast("bigint").alias("completed_orders"),
        *[F.coalesce(F.sum(F.when(done, F.col(c))), zero).alias(c)
          for c in ("revenue_cents", "cost_cents", "profit_cents")]
    ).withColumn("cursor", F.lit(cursor).cast("bigint"))


def normalize_categories(events: DataFrame) -> DataFrame:
    """Each distinct raw category spelling with its normalised form."""
    return events.select(F.col("category").alias("raw")).distinct() \
        .withColumn("normalized", normalize_label(F.col("raw")))


def sequence_order_violations(events: DataFrame, arrival: str, by: list[str] | None = None,
                              seq: str = "event_seq") -> DataFrame:
    """Rows whose sequence does not exceed every earlier sequence in arrival order.

    ``arrival`` is an explicit arrival position (DataFrames have no row order);
    gaps in the sequence are allowed, repeats and reversals are not. The check
    runs per ``by`` group (a batch or page), so a window holds one batch.
    """
    order = Window.partitionBy(*(by or [])).orderBy(arrival) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max(F.col(seq)).over(order)
    return events.withColumn("_prev_seq", prev).where(F.col(seq) <= F.col("_prev_seq"))
