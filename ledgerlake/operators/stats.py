"""Exact order statistics and quantiles without gathering a column in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer. Here each requested rank is first bracketed with
``percentile_approx`` (whose rank error is bounded by n / accuracy), the rows
below the bracket are counted exactly, and only rows inside a bracket are
brought to the driver once the bracket holds at most ``max_collect`` rows.
Each refinement shrinks a bracket by roughly accuracy / 4, so a handful of
passes suffice at any size. A bracket excludes its ends: a value that the
counts show to be the answer is taken at once, however many rows repeat it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import with_known_size

MAX_COLLECT = 100_000
ACCURACY = 10_000


def _inside(lo, hi):
    v = F.col("v")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v > F.lit(lo))
    if hi is not None:
        cond = cond & (v < F.lit(hi))
    return cond


def order_statistics(values: DataFrame, wanted: dict, *, max_collect: int = MAX_COLLECT,
                     accuracy: int = ACCURACY, sizes: dict | None = None) -> dict:
    """Exact k-th smallest non-null values.

    ``values`` has columns ``g`` (group) and ``v`` (a numeric value); ``wanted``
    maps a group to the zero-based ranks needed. Returns ``{(g, k): value}``.
    Raises ``ValueError`` if a rank is outside the group's non-null values.
    """
    base = values.where(F.col("v").isNotNull() & ~F.isnan(F.col("v").cast("double")))
    if sizes is None:
        sizes = {r["g"]: r["n"] for r in
                 base.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    # bracket state per (g, k): [lo, hi, below, inside]
    state = {}
    for g, ranks in wanted.items():
        n = sizes.get(g, 0)
        for k in ranks:
            if not 0 <= k < n:
                raise ValueError(f"rank {k} outside the {n} values of {g!r}")
            state[(g, k)] = [None, None, 0, n]
    result = {}
    while state:
        small = {key: s for key, s in state.items() if s[3] <= max_collect}
        if small:
            cond = F.lit(False)
            for (g, _), (lo, hi, _, _) in small.items():
                cond = cond | ((F.col("g") == F.lit(g)) & _inside(lo, hi))
            # At most max_collect rows per bracket reach the driver, through Arrow.
            rows = base.where(cond).select("g", "v").toPandas()
            for (g, k), (lo, hi, below, _) in small.items():
                v = rows.loc[rows["g"] == g, "v"]
                if lo is not None:
                    v = v[v > lo]
                if hi is not None:
                    v = v[v < hi]
                ordered = v.sort_values(kind="stable").to_numpy()
                value = ordered[k - below]
                result[(g, k)] = value.item() if hasattr(value, "item") else value
                del state[(g, k)]
        if not state:
            break
        # Refine the large brackets with approximate quantiles inside them.
        aggs, keys = [], list(state)
        for i, (g, k) in enumerate(keys):
            lo, hi, below, inside = state[(g, k)]
            f = (k - below) / max(inside - 1, 1)
            eps = 2.0 / accuracy
            fr = [max(0.0, f - eps), min(1.0, f + eps)]
            sel = (F.col("g") == F.lit(g)) & _inside(lo, hi)
            aggs.append(F.percentile_approx(F.when(sel, F.col("v")), fr, accuracy).alias(f"q{i}"))
        approx = base.agg(*aggs).first()
        counts = []
        for i, (g, k) in enumerate(keys):
            inside = (F.col("g") == F.lit(g)) & _inside(*state[(g, k)][:2])
            qlo, qhi = (F.lit(q) for q in approx[f"q{i}"])
            counts += [F.count_if(inside & (F.col("v") < qlo)).alias(f"a{i}"),
                       F.count_if(inside & (F.col("v") <= qlo)).alias(f"b{i}"),
                       F.count_if(inside & (F.col("v") < qhi)).alias(f"c{i}"),
                       F.count_if(inside & (F.col("v") <= qhi)).alias(f"d{i}")]
        got = base.agg(*counts).first()
        for i, key in enumerate(keys):
            lo, hi, below, inside = state[key]
            qlo, qhi = approx[f"q{i}"]
            under_lo, upto_lo, under_hi, upto_hi = (got[f"{x}{i}"] for x in "abcd")
            rank = key[1] - below
            if under_lo <= rank < upto_lo or under_hi <= rank < upto_hi:
                result[key] = qlo if rank < upto_lo else qhi
                del state[key]
            elif rank < under_lo:
                state[key] = [lo, qlo, below, under_lo]
            elif rank < under_hi:
                state[key] = [qlo, qhi, below + upto_lo, under_hi - upto_lo]
            else:
                state[key] = [qhi, hi, below + upto_hi, inside - upto_hi]
    return result


def interpolated_quantiles(values: DataFrame, probs: dict, counts: dict | None = None,
                           extra_ranks: dict | None = None) -> tuple[dict, dict]:
    """Linearly interpolated quantiles at position q (m - 1), m = non-null count per group.

    ``probs`` maps a group to a list of q in [0, 1]; ``extra_ranks`` asks for
    further exact order statistics in the same passes. Returns
    ``({(g, q): value}, {(g, k): order statistic})``.
    """
    if counts is None:
        counts = {r["g"]: r["n"] for r in values.where(F.col("v").isNotNull())
                  .groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranks, plan = {g: set(r) for g, r in (extra_ranks or {}).items()}, {}
    for g, qs in probs.items():
        m = counts.get(g, 0)
        if m == 0:
            raise ValueError(f"no non-null values for {g!r}")
        for q in qs:
            pos = q * (m - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            plan[(g, q)] = (lo, hi, pos - lo)
            ranks.setdefault(g, set()).update({lo, hi})
    stats = order_statistics(values, {g: sorted(r) for g, r in ranks.items()}, sizes=counts)
    out = {}
    for (g, q), (lo, hi, t) in plan.items():
        a, b = stats[(g, lo)], stats[(g, hi)]
        out[(g, q)] = float(a) if lo == hi else float(a + (b - a) * t)
    return out, stats


def kth_value(df: DataFrame, column: str, k: int) -> object:
    """The k-th smallest (zero-based) non-null value of one column, exactly."""
    values = df.select(F.lit("x").alias("g"), F.col(column).alias("v"))
    return order_statistics(values, {"x": [k]})[("x", k)]


#: Rows that one task orders when rows are numbered.
ROWS_PER_RANGE = 1_000_000
#: Spark's row ids hold the partition above this many bits and the place in it below.
PLACE_BITS = 33


def consecutive_numbers(df: DataFrame, order_col: str, start: int = 1,
                        out: str = "position") -> DataFrame:
    """Number rows start, start + 1, ... in ``order_col`` order (values must be unique).

    The rows are range partitioned into pieces of about ``ROWS_PER_RANGE`` and
    sorted there. A row's number is its place in its piece plus the rows of all
    earlier pieces, which takes one small row per piece to know.
    """
    pieces = df.count() // ROWS_PER_RANGE + 1
    ordered = df.repartitionByRange(pieces, order_col).sortWithinPartitions(order_col).checkpoint()
    placed = ordered.withColumn("_id", F.monotonically_increasing_id()) \
        .withColumn("_piece", F.shiftright("_id", PLACE_BITS))
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_piece").agg(F.count(F.lit(1)).alias("_rows")) \
        .select("_piece", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(with_known_size(offsets, "piece-offsets"), "_piece") \
        .withColumn(out, (F.lit(start) + F.col("_before") + place).cast("bigint")) \
        .select(*df.columns, out)
