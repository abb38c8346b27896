"""Running totals and what is built on them; all rows are made up for these tests."""

import random
from itertools import accumulate

from ledgerlake.operators import running
from ledgerlake.plans.load_history import unloaded_stretches


def test_totals_carry_over_between_ranges(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 7)
    values = [random.Random(5).randint(-9, 9) for _ in range(60)]
    rows = spark.createDataFrame([(i * 3, v) for i, v in enumerate(values)][::-1], "place long, v long")
    found = running.with_running(rows.withColumn("w", rows.v), "place", sums=("v",), maxima=("w",)).orderBy("place")
    got = found.collect()
    assert [r["running_v"] for r in got] == list(accumulate(values))
    assert [r["running_w"] for r in got] == list(accumulate(values, max))
    before = running.with_running(rows, "place", maxima=("v",), inclusive=False).orderBy("place").collect()
    assert [r["running_v"] for r in before] == [None, *accumulate(values[:-1], max)]


def test_stretches_equal_marking_every_number(spark):
    rng = random.Random(11)
    runs = [("success", 0, 4), ("success", 0, 4), ("success", 5, 5), ("success", None, 9), (None, 6, None)]
    for _ in range(25):
        start = rng.randint(0, 150)
        runs.append((rng.choice(["success", "success", "failed"]), start, start + rng.randint(-2, 8)))
    covered = {n for status, low, high in runs if status == "success" and low is not None
               for n in range(low + 1, high + 1)}
    expected, first = [], None
    for n in range(min(covered), max(covered) + 1):
        if n not in covered:
            first = n if first is None else first
            if n + 1 in covered:
                stopped = sum(s != "success" and low is not None and first - 1 <= low <= n - 1 for s, low, _ in runs)
                expected.append((first, n, n - first + 1, stopped))
                first = None
    frame = spark.createDataFrame(runs, "status string, cursor_before long, cursor_after long")
    assert sorted(map(tuple, unloaded_stretches(frame).collect())) == expected
    assert unloaded_stretches(frame.limit(0)).count() == 0
