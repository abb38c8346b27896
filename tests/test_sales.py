import datetime as dt
import re
from pathlib import Path

import pytest

D = dt.date
# Twelve sales over three months, one cancelled and one pending.
SALES = [
    (1, D(2026, 1, 5), 1, 2, 2000, 1200, 0, "completed"),
    (2, D(2026, 1, 10), 2, 10, 300, 100, 200, "completed"),
    (3, D(2026, 1, 15), 3, 1, 8000, 5000, 500, "completed"),
    (4, D(2026, 1, 20), 4, 1, 15000, 9000, 0, "cancelled"),
    (5, D(2026, 2, 2), 4, 2, 15000, 9000, 1000, "completed"),
    (6, D(2026, 2, 12), 1, 3, 2000, 1200, 0, "completed"),
    (7, D(2026, 2, 18), 2, 20, 300, 100, 0, "completed"),
    (8, D(2026, 2, 25), 3, 2, 8000, 5000, 0, "pending"),
    (9, D(2026, 3, 3), 3, 3, 8000, 5000, 1500, "completed"),
    (10, D(2026, 3, 10), 4, 1, 15000, 9000, 0, "completed"),
    (11, D(2026, 3, 18), 1, 5, 2000, 1200, 500, "completed"),
    (12, D(2026, 3, 25), 2, 10, 300, 100, 0, "completed"),
]
PRODUCTS = [(1, "Pen", "Stationery"), (2, "Pencil", "Stationery"), (3, "Mouse", "Computing"),
            (4, "Keyboard", "Computing")]


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(PRODUCTS, "product_id bigint, product string, category string")


def test_union_and_table_difference_keep_repeats(spark):
    from ledgerlake.operators.compare import table_difference, union_batches
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k bigint, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k bigint")
    both = union_batches([a, b])
    assert both.count() == 3
    left_only, right_only = table_difference(both, a)
    assert left_only.count() == 1 and right_only.count() == 0
