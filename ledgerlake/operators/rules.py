"""Data-quality rules, gates and quarantine reasons.

A rule is a code plus a boolean Column that is true on a violating row; a null
outcome means the rule does not apply to that row. The same rules drive both
policies: a gate that blocks a whole batch on any violation, and a quarantine
that keeps good rows and lists every reason for the bad ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    code: str
    violation: Column


class QualityGateError(ValueError):
    """A batch broke at least one rule; ``counts`` maps rule code to violations."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        broken = ", ".join(f"{k}={v}" for k, v in counts.items() if v)
        super().__init__(f"quality gate failed: {broken}")


def _flag(rule: Rule) -> Column:
    return F.coalesce(rule.violation, F.lit(False))


def any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for name in columns:
        cond = cond | F.col(name).isNull()
    return cond


def repeated_key_rows(df: DataFrame, keys: list[str], by: list[str] | None = None) -> DataFrame:
    """Per ``by`` group, the rows whose key occurs on another row of that group.

    Pure aggregation (map-side combine), so a hot key never lands whole in one task.
    """
    by = by or []
    per_key = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("violations"))


def violation_counts(df: DataFrame, rules: list[Rule],
                     extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per rule (in the given order) with its violation count, zeros included.

    ``extra`` maps a rule code to a one-row DataFrame with a ``violations``
    column, for rules that need an aggregate of their own (repeated keys).
    """
    aggs = [F.count_if(_flag(r)).cast("bigint").alias(f"r{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    pairs = [F.struct(F.lit(i).alias("pos"), F.lit(r.code).alias("rule"),
                      F.col(f"r{i}").alias("violations")) for i, r in enumerate(rules)]
    out = counts.select(F.explode(F.array(*pairs)).alias("x")).select("x.*")
    for code, frame in (extra or {}).items():
        out = out.unionByName(frame.select(F.lit(len(rules)).alias("pos"), F.lit(code).alias("rule"),
                                           F.col("violations").cast("bigint")))
    return out


def ordered_rule_counts(counts: DataFrame, order: list[str]) -> DataFrame:
    """Attach the rule order to (rule, violations) rows and drop helper columns."""
    pos = {code: i for i, code in enumerate(order)}
    position = F.create_map(*[x for code, i in pos.items() for x in (F.lit(code), F.lit(i))])
    return counts.select("rule", "violations").withColumn("_pos", position[F.col("rule")]) \
        .coalesce(1).sortWithinPartitions("_pos").drop("_pos")


def violation_counts_by(df: DataFrame, by: list[str], rules: list[Rule]) -> DataFrame:
    """(by..., rule, violations) for every group and rule with at least one violation."""
    aggs = [F.count_if(_flag(r)).cast("bigint").alias(f"r{i}") for i, r in enumerate(rules)]
    grouped = df.groupBy(*by).agg(*aggs)
    pairs = [F.struct(F.lit(r.code).alias("rule"), F.col(f"r{i}").alias("violations"))
             for i, r in enumerate(rules)]
    return grouped.select(*by, F.explode(F.array(*pairs)).alias("x")) \
        .select(*by, "x.rule", "x.violations").where(F.col("violations") > 0)


def collect_counts(counts: DataFrame) -> dict[str, int]:
    """Bring a (rule, violations) table to the driver; it has one row per rule."""
    return {r["rule"]: int(r["violations"]) for r in counts.collect()}


def require_clean(counts: DataFrame) -> dict[str, int]:
    """Raise ``QualityGateError`` if any rule count is above zero."""
    result = collect_counts(counts)
    if any(v > 0 for v in result.values()):
        raise QualityGateError(result)
    return result


def reasons(rules: list[Rule]) -> Column:
    """Codes of the broken rules in rule order, each followed by ';' ('' when none)."""
    return F.concat(*[F.when(_flag(r), F.lit(r.code + ";")).otherwise(F.lit(""))
                      for r in rules])
