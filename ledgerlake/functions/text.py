"""Text normalisation as Column functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerlake.session import with_known_size

# Leading or trailing Unicode white space (tabs and no-break spaces included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text stays."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def normalize_label(col: Column) -> Column:
    """Strip outer Unicode white space and lower-case; accents and inner spaces stay."""
    return F.lower(strip_unicode(col))


def is_blank(col: Column) -> Column:
    """True when nothing is left after removing Unicode white space (null stays null)."""
    return strip_unicode(col) == F.lit("")


def _make_folder():
    # Built inside a factory so the function ships to Python workers by value
    # and needs nothing beyond the standard library and pandas there.
    import unicodedata as ud

    def fold_value(value):
        if value is None or not value.strip():
            return None
        decomposed = ud.normalize("NFKD", value)
        return "".join(ch for ch in decomposed if not ud.combining(ch)).strip().lower()

    def fold_series(values: pd.Series) -> pd.Series:
        # Categories repeat heavily inside a batch: fold each distinct value once.
        mapping = {v: fold_value(v) for v in values.dropna().unique()}
        return values.map(mapping, na_action="ignore")

    return fold_value, fold_series


fold_value, _fold_series = _make_folder()
fold_value.__doc__ = "Null or blank gives None; else NFKD, combining marks dropped, stripped, lower."
_FOLD_UDF = None


def fold_text(col: Column) -> Column:
    """Accent- and case-folded text (Arrow-batched; each distinct value folded once per batch)."""
    global _FOLD_UDF
    if _FOLD_UDF is None:
        _FOLD_UDF = pandas_udf(_fold_series, StringType())
    return _FOLD_UDF(col)


def fold_mapping(values: Column, source: DataFrame) -> DataFrame:
    """Distinct values of a column and their folded form, as a DataFrame (raw, folded).

    Category columns repeat a handful of spellings across billions of rows:
    folding each distinct spelling once keeps Python off the per-row path.
    """
    distinct = source.select(values.alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return distinct.withColumn("folded", fold_text(F.col("raw")))


def with_folded(df: DataFrame, columns: dict, source: DataFrame | None = None) -> DataFrame:
    """Add folded copies of text columns: ``{source column: output column}``.

    The distinct spellings (read from ``source``, default ``df``) are folded
    once and stored as a lookup, whose measured size decides how it is joined.
    """
    source = source if source is not None else df
    union = None
    for col_name in columns:
        part = source.select(F.col(col_name).alias("_v"))
        union = part if union is None else union.unionByName(part)
    mapping = with_known_size(fold_mapping(F.col("_v"), union), "folded-spellings")
    out = df
    for src, dst in columns.items():
        m = mapping.select(F.col("raw").alias(f"_raw_{dst}"), F.col("folded").alias(dst))
        out = out.join(m, out[src] == m[f"_raw_{dst}"], "left").drop(f"_raw_{dst}")
    return out
