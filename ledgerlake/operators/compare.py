"""Comparing tables: cell reconciliation, version diffs, key sets, multiset differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType, IntegralType

_EXACT = "decimal(38,9)"


def _comparable(col: Column, dtype) -> Column:
    # Integers and decimals compare by value whatever their declared type.
    if isinstance(dtype, (IntegralType, DecimalType)):
        return col.cast(_EXACT)
    if isinstance(dtype, FractionalType):
        return col.cast("double")
    return col


def reconcile(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """(key, column, left_value, right_value) for every differing cell.

    A key on one side only gives one row with column '*' and 'present' on the
    side that has it. Nulls equal only nulls. Equal tables give no rows.
    """
    cols = [c for c in left.columns if c != key]
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    lhs = left.select(key, F.struct(*cols).alias("_l"), F.lit(True).alias("_lp"))
    rhs = right.select(key, F.struct(*[c for c in cols if c in rtypes]).alias("_r"),
                       F.lit(True).alias("_rp"))
    joined = lhs.join(rhs, key, "full_outer")
    one_side = joined.where(F.col("_lp").isNull() | F.col("_rp").isNull()).select(
        key, F.lit("*").alias("column"),
        F.when(F.col("_lp"), F.lit("present")).alias("left_value"),
        F.when(F.col("_rp"), F.lit("present")).alias("right_value"))
    cells = []
    for c in cols:
        lv = F.col(f"_l.{c}")
        rv = F.col(f"_r.{c}") if c in rtypes else F.lit(None)
        same = _comparable(lv, ltypes[c]).eqNullSafe(_comparable(rv, rtypes.get(c, ltypes[c])))
        cells.append(F.struct(F.lit(c).alias("column"), lv.cast("string").alias("left_value"),
                              rv.cast("string").alias("right_value"), (~same).alias("differs")))
    both = joined.where(F.col("_lp") & F.col("_rp")) \
        .select(key, F.explode(F.array(*cells)).alias("x")) \
        .where(F.col("x.differs")).select(key, "x.column", "x.left_value", "x.right_value")
    return both.unionByName(one_side)


def version_diff(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """(key, change) with change 'added', 'removed' or 'changed'; unchanged keys are absent."""
    cols = [c for c in a.columns if c != key]
    lhs = a.select(key, F.struct(*cols).alias("_a"))
    rhs = b.select(key, F.struct(*cols).alias("_b"))
    joined = lhs.join(rhs, key, "full_outer")
    change = F.when(F.col("_a").isNull(), "added").when(F.col("_b").isNull(), "removed") \
        .when(~F.col("_a").eqNullSafe(F.col("_b")), "changed")
    return joined.select(key, change.alias("change")).where(F.col("change").isNotNull())


def key_sets(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys only in a, only in b and in both, zero counts included."""
    ka = a.select(key).distinct().withColumn("_a", F.lit(True))
    kb = b.select(key).distinct().withColumn("_b", F.lit(True))
    joined = ka.join(kb, key, "full_outer")
    counts = joined.agg(
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNull()).alias("only_a"),
        F.count_if(F.col("_a").isNull() & F.col("_b").isNotNull()).alias("only_b"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("both"))
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("membership"), F.col(m).cast("bigint").alias("keys"))
        for m in ("only_a", "only_b", "both")])).alias("x")).select("x.*")


def table_difference(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of left missing from right and rows of right missing from left, counting repeats."""
    return left.exceptAll(right), right.exceptAll(left)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate batches with the same columns by name, keeping duplicate rows."""
    if not frames:
        raise ValueError("no batches to combine")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
