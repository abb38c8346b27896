"""Delivery orders: cleaning with quarantine and an embargoed time split.

Raw rows arrive as text. Exact duplicates are dropped first; every remaining
row of an id that still occurs more than once is rejected (no winner is
chosen). Each rule adds a reason code, in a fixed order, so rejected rows say
everything that is wrong with them. Splits follow the calendar: cut dates are
taken from the distinct order days, and a 7-day label horizon keeps rows whose
label would be known only after a cut out of the earlier split (embargo).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import coerce_date, coerce_number, is_finite, \
    is_numeric_text, weekday_monday0
from ledgerlake.functions.text import with_folded
from ledgerlake.operators.rules import Rule, reasons

RAW_COLUMNS = ["order_id", "order_date", "order_value", "quantity", "distance_km", "channel",
               "region", "actual_delivery_days", "late"]
NEW_COLUMNS = RAW_COLUMNS[:7]
ORDER_ID_PATTERN = r"\AORD[0-9]+\z"
LABEL_HORIZON_DAYS = 7
MIN_DISTINCT_DAYS = 60
VALIDATION_SHARE, TEST_SHARE = 0.6, 0.8
NUMERIC_FIELDS = [("value", "order_value"), ("quantity", "quantity"),
                  ("distance", "distance_km"), ("label", "late")]
FEATURES = ["order_value", "quantity", "distance_km", "value_per_item", "weekday"]
CATEGORICAL = ["channel", "region"]


class SplitGuardFailed(ValueError):
    """Too few days, an empty split or a single label class in train."""


def _coerced(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add typed companions of the text columns (numbers, date, folded categories)."""
    cols = {f"_{short}": coerce_number(F.col(name)) for short, name in NUMERIC_FIELDS}
    cols["_date"] = coerce_date(F.col("order_date"))
    typed = df.withColumns(cols)
    return with_folded(typed, {"channel": "_channel", "region": "_region"}, source)


def conflicting_ids(deduped: DataFrame) -> DataFrame:
    """(order_id, versions) for ids on more than one distinct row; nulls form one id."""
    return deduped.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions")) \
        .where(F.col("versions") > 1)


def delivery_rules() -> list[Rule]:
    c = F.col
    rules = [Rule("conflicting_id", c("_conflict")),
             Rule("invalid_id", c("order_id").isNull() | ~c("order_id").rlike(ORDER_ID_PATTERN)),
             Rule("invalid_date", c("_date").isNull())]
    for short, name in NUMERIC_FIELDS:
        rules.append(Rule(f"{short}_not_numeric", c(name).isNotNull() & ~is_numeric_text(c(name))))
        rules.append(Rule(f"{short}_not_finite", c(f"_{short}").isNotNull()
                          & ~is_finite(c(f"_{short}"))))
    q = c("_quantity")
    rules += [
        Rule("invalid_quantity", q.isNull() | (q <= 0) | ~is_finite(q) | (q != F.floor(q))),
        Rule("invalid_value", c("_value").isNotNull() & (c("_value") <= 0)),
        Rule("invalid_distance", c("_distance").isNotNull() & (c("_distance") < 0)),
        Rule("invalid_label", F.coalesce(~c("_label").isin(0.0, 1.0), F.lit(True))),
    ]
    return rules


def tag_rows(raw: DataFrame) -> DataFrame:
    """Deduplicated rows with coerced values and a ``reasons`` text ('' when valid).

    Duplicates collapse map-side; the id count is an aggregate, so a hot id
    (or a flood of null ids) is pre-aggregated instead of landing in one task.
    """
    deduped = raw.select(*RAW_COLUMNS).dropDuplicates()
    conflicts = conflicting_ids(deduped).select(F.col("order_id").alias("_cid"),
                                                F.lit(True).alias("_conflict"))
    flagged = deduped.join(conflicts, deduped["order_id"].eqNullSafe(conflicts["_cid"]), "left") \
        .drop("_cid").withColumn("_conflict", F.coalesce(F.col("_conflict"), F.lit(False)))
    coerced = _coerced(flagged, source=raw)
    return coerced.withColumn("reasons", reasons(delivery_rules()))


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Valid rows, typed and folded."""
    return tagged.where(F.col("reasons") == "").select(
        "order_id", F.col("_date").alias("order_date"), F.col("_value").alias("order_value"),
        F.col("_quantity").cast("bigint").alias("quantity"),
        F.col("_distance").alias("distance_km"), F.col("_channel").alias("channel"),
        F.col("_region").alias("region"), "actual_delivery_days",
        F.col("_label").cast("int").alias("late"))


def quarantine_rows(tagged: DataFrame) -> DataFrame:
    """Rejected rows with their coerced values and every reason."""
    return tagged.where(F.col("reasons") != "").select(
        "order_id", F.col("_date").alias("order_date"), F.col("_value").alias("order_value"),
        F.col("_quantity").alias("quantity"), F.col("_distance").alias("distance_km"),
        F.col("_channel").alias("channel"), F.col("_region").alias("region"),
        "actual_delivery_days", F.col("_label").alias("late"), "reasons")


def quality_profile(raw: DataFrame, tagged: DataFrame) -> DataFrame:
    """One row accounting every raw row as duplicate, rejected or valid, plus gaps."""
    total = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    valid = F.col("reasons") == ""
    parts = tagged.agg(
        F.count(F.lit(1)).alias("_kept"), F.count_if(~valid).alias("rejected_rows"),
        F.count_if(valid).alias("valid_rows"),
        *[F.count_if(valid & F.col(src).isNull()).alias(f"missing_{name}")
          for name, src in (("order_value", "_value"), ("quantity", "_quantity"),
                            ("distance_km", "_distance"), ("channel", "_channel"),
                            ("region", "_region"))])
    out = total.crossJoin(parts).withColumn("duplicate_rows", F.col("raw_rows") - F.col("_kept"))
    return out.select(*[F.col(c).cast("bigint") for c in (
        "raw_rows", "duplicate_rows", "rejected_rows", "valid_rows", "missing_order_value",
        "missing_quantity", "missing_distance_km", "missing_channel", "missing_region")])


def temporal_cutoffs(clean: DataFrame) -> DataFrame:
    """One row: distinct_days and the validation and test cut dates.

    Only the distinct days are ranked (a calendar's worth of values), so the
    unpartitioned window sees a few thousand rows at most.
    """
    days = clean.select("order_date").distinct().where(F.col("order_date").isNotNull())
    ranked = days.withColumn("_pos", F.row_number().over(Window.orderBy("order_date")) - 1)
    n = F.count(F.lit(1)).over(Window.partitionBy())
    with_n = ranked.withColumn("_n", n)
    pick = with_n.agg(
        F.max("_n").alias("distinct_days"),
        F.max(F.when(F.col("_pos") == F.floor(F.col("_n") * VALIDATION_SHARE), F.col("order_date")))
        .alias("validation_cut"),
        F.max(F.when(F.col("_pos") == F.floor(F.col("_n") * TEST_SHARE), F.col("order_date")))
        .alias("test_cut"))
    return pick.select(F.coalesce(F.col("distinct_days"), F.lit(0)).cast("bigint")
                       .alias("distinct_days"), "validation_cut", "test_cut")


def checked_cutoffs(clean: DataFrame) -> tuple[int, object, object]:
    row = temporal_cutoffs(clean).first()
    if row["distinct_days"] < MIN_DISTINCT_DAYS:
        raise SplitGuardFailed(f"only {row['distinct_days']} distinct days; "
                               f"{MIN_DISTINCT_DAYS} needed")
    return row["distinct_days"], row["validation_cut"], row["test_cut"]


def assign_split(clean: DataFrame, validation_cut, test_cut) -> DataFrame:
    """Add ``split``: train, validation, test or embargo, by order date."""
    d = F.col("order_date")
    horizon = F.date_add(d, LABEL_HORIZON_DAYS)
    v, t = F.lit(validation_cut), F.lit(test_cut)
    split = F.when(horizon < v, "train").when((d >= v) & (horizon < t), "validation") \
        .when(d >= t, "test").otherwise("embargo")
    return clean.withColumn("split", split)


def check_split(split: DataFrame) -> None:
    """Fail on an empty train, validation or test split, or one label class in train."""
    stats = {r["split"]: r for r in split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("late").alias("labels")).collect()}
    for name in ("train", "validation", "test"):
        if name not in stats:
            raise SplitGuardFailed(f"split {name} is empty")
    if stats["train"]["labels"] < 2:
        raise SplitGuardFailed("train holds a single label value")


def temporal_split(clean: DataFrame) -> DataFrame:
    """Clean rows with their split, after every guard passed."""
    _, v, t = checked_cutoffs(clean)
    split = assign_split(clean, v, t)
    check_split(split)
    return split


def split_profile(split: DataFrame, clean_cutoffs: DataFrame) -> DataFrame:
    """Rows, date range and positives per non-empty split, with the cut dates."""
    per = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("bigint").alias("positives"))
    return per.crossJoin(F.broadcast(clean_cutoffs.select("validation_cut", "test_cut")))


def derive_features(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inputs known when the order is placed; label, outcome and date never enter.

    ``keep`` names further columns to carry along.
    """
    value = F.col("order_value")
    qty = F.col("quantity").cast("double")
    # IEEE division: x / 0 is +/-infinity (later clipped to a bound), 0 / 0 is missing.
    per_item = F.when(value.isNull() | qty.isNull(), F.lit(None).cast("double")) \
        .when(qty == 0, F.when(value > 0, F.lit(float("inf")))
              .when(value < 0, F.lit(float("-inf")))) \
        .otherwise(value / qty)
    return clean.select(
        "order_id", value.alias("order_value"), qty.alias("quantity"), "distance_km",
        per_item.alias("value_per_item"),
        weekday_monday0(F.col("order_date")).cast("double").alias("weekday"),
        "channel", "region", *keep)


def coerce_new_orders(new: DataFrame) -> DataFrame:
    """Unlabelled orders typed like clean rows: bad numbers, dates become null; folded text."""
    def num(name):
        v = coerce_number(F.col(name))
        return F.when(is_finite(v), v)
    typed = new.select(
        "order_id", coerce_date(F.col("order_date")).alias("order_date"),
        num("order_value").alias("order_value"), num("quantity").alias("quantity"),
        num("distance_km").alias("distance_km"), F.col("channel").alias("_raw_channel"),
        F.col("region").alias("_raw_region"))
    folded = with_folded(typed, {"_raw_channel": "channel", "_raw_region": "region"})
    return folded.drop("_raw_channel", "_raw_region")
