"""Reports on pseudonymous customers, compared with plain Python; all rows are made up for these tests."""

import random
from collections import defaultdict
from itertools import combinations

from ledgerlake.plans import exposure
from ledgerlake.session import apply_session_defaults

TYPES = "sale_date string, category string, quantity long, revenue_cents long, customer_pseudonym string"


def test_exposure_equals_grouping_by_hand(spark):
    apply_session_defaults(spark)
    rng = random.Random(3)
    rows = [(rng.choice(["2024-01-01", "2024-01-02", None]), rng.choice(["A", "B", None]), rng.choice([1, 2, None]),
             rng.choice([100, 200, 300, 400, None]), rng.choice(["x", "x", "x", "y", "z", None])) for _ in range(60)]
    got = {r[0]: tuple(r)[1:] for r in exposure.reidentification_exposure(spark.createDataFrame(rows, TYPES)).collect()}
    names = exposure.KNOWN_COLUMNS
    assert len(got) == 15
    for size in range(1, 5):
        for subset in combinations(range(4), size):
            groups = defaultdict(list)
            for row in rows:
                if row[4] is not None:
                    groups[tuple(row[i] for i in subset)].append(row[4])
            exposed = [g for g in groups.values() if len(set(g)) == 1]
            assert got[",".join(names[i] for i in subset)] == (
                len(groups), len(exposed), sum(map(len, exposed)), len({g[0] for g in exposed}))


def test_exposure_groups_one_combination_at_a_time(spark):
    plan = exposure.reidentification_exposure(spark.createDataFrame([], TYPES))._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Expand" not in plan


def test_exposure_without_orders(spark):
    found = exposure.reidentification_exposure(spark.createDataFrame([], TYPES)).collect()
    assert len(found) == 15 and all(tuple(r)[1:] == (0, 0, 0, 0) for r in found)


def test_returning_customers_of_large_months_are_close(spark):
    apply_session_defaults(spark)
    # 60,000 and 50,000 customers, 20,000 of them in both months, one with many orders; a third month shares none.
    orders = spark.sql("""
        SELECT '2024-01-05' AS sale_date, concat('c', id) AS customer_pseudonym FROM range(60000)
        UNION ALL SELECT '2024-03-05', concat('c', id + 40000) FROM range(50000)
        UNION ALL SELECT '2024-03-06', 'c40000' FROM range(20000)
        UNION ALL SELECT '2024-04-01', concat('d', id) FROM range(10)
        UNION ALL SELECT * FROM VALUES ('2024-13-01', 'c1'), ('2024-4-1', 'c1'), (NULL, 'c1'), ('2024-04-01', NULL)""")
    found = {(r[0], r[1]): tuple(r)[2:] for r in exposure.customer_returns(orders).collect()}
    assert found.keys() == {("2024-01", "2024-03"), ("2024-01", "2024-04"), ("2024-03", "2024-04")}
    assert found["2024-01", "2024-04"] == (60000, 10, 0) and found["2024-03", "2024-04"] == (50000, 10, 0)
    customers, later, returning = found["2024-01", "2024-03"]
    assert (customers, later) == (60000, 50000) and abs(returning - 20000) <= 0.05 * 90000
