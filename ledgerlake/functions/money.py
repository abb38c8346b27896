"""Money figures on integer cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def revenue_cents(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x unit price - discount (exact; ANSI mode fails on overflow)."""
    return quantity * unit_price - discount


def cost_cents(quantity: Column, unit_cost: Column) -> Column:
    return quantity * unit_cost


def with_money_metrics(df: DataFrame, quantity: str = "quantity",
                       unit_price: str = "unit_price_cents",
                       unit_cost: str = "unit_cost_cents",
                       discount: str = "discount_cents") -> DataFrame:
    """Add revenue_cents, cost_cents and profit_cents (profit may be negative)."""
    rev = revenue_cents(F.col(quantity), F.col(unit_price), F.col(discount))
    cost = cost_cents(F.col(quantity), F.col(unit_cost))
    return df.withColumns({"revenue_cents": rev, "cost_cents": cost}).withColumn(
        "profit_cents", F.col("revenue_cents") - F.col("cost_cents"))


def discount_above_gross(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Discount beyond quantity x price, or a gross that overflows 64 bits.

    Null when any input is null, so the rule is only broken on present values.
    """
    gross = F.try_multiply(quantity, unit_price)
    present = quantity.isNotNull() & unit_price.isNotNull() & discount.isNotNull()
    return F.when(present, gross.isNull() | (discount > gross))
