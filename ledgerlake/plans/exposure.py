"""What published orders reveal about customers although their names are replaced."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import iso_date, month_key
from ledgerlake.operators.compare import union_batches
from ledgerlake.plans.governance import EXAMPLE_KEYS, minimize
from ledgerlake.session import table_job, with_known_size
from ledgerlake.sources.tables import read_table

#: Published columns that somebody may know about an order from elsewhere.
KNOWN_COLUMNS = ("sale_date", "category", "quantity", "revenue_cents")
#: Power of two of the customers a monthly sketch remembers. Above that number, the customers two months
#: share are estimated with a standard error under 1% of the customers of both.
SKETCH_POWER = 14

CUSTOMER_RETURN_COUNTS_SQL = """
WITH months AS (
  SELECT DISTINCT strftime(try_cast(sale_date AS DATE), '%Y-%m') AS month, customer FROM customer_orders
  WHERE status = 'completed' AND customer IS NOT NULL AND try_cast(sale_date AS DATE) IS NOT NULL
    AND regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
sizes AS (SELECT month, count(*) AS n FROM months GROUP BY month),
common AS (SELECT a.month, b.month AS later_month, count(*) AS n
           FROM months a JOIN months b ON a.customer = b.customer AND a.month < b.month GROUP BY ALL)
SELECT a.month, b.month AS later_month, a.n AS customers, b.n AS later_customers, coalesce(c.n, 0) AS returning
FROM sizes a JOIN sizes b ON a.month < b.month
LEFT JOIN common c ON c.month = a.month AND c.later_month = b.month
"""


def reidentification_exposure(orders: DataFrame, columns: tuple[str, ...] = KNOWN_COLUMNS,
                              customer: str = "customer_pseudonym") -> DataFrame:
    """For every combination of ``columns``, how many orders and customers it singles out.

    Orders that agree in the combination form a group, nulls being equal. If all
    of them belong to one customer, whoever knows these values knows the
    customer's other orders. Equal orders are merged before the combinations are
    formed. Orders without a customer are left out.
    """
    subsets = [s for size in range(1, len(columns) + 1) for s in combinations(columns, size)]
    names = orders.sparkSession.createDataFrame([(i, ",".join(s)) for i, s in enumerate(subsets)],
                                                "subset int, column_set string")
    own = orders.where(F.col(customer).isNotNull()).groupBy(*columns).agg(
        F.min(customer).alias("first"), F.max(customer).alias("last"), F.count(F.lit(1)).alias("n"))
    # One grouping per combination over the same shuffled orders: a cube would have
    # every task remember the groups of all combinations at once.
    groups = union_batches([own.groupBy(*s).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
        .select(F.lit(i).alias("subset"), "first", "last", "n") for i, s in enumerate(subsets)])
    single = F.when(F.col("first") == F.col("last"), F.col("first"))
    owners = groups.groupBy("subset", single.alias("owner")).agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n").alias("orders"))
    exposed = F.col("owner").isNotNull()
    figures = owners.groupBy("subset").agg(
        F.sum("groups").alias("groups"), F.sum(F.when(exposed, F.col("groups"))).alias("exposed_groups"),
        F.sum(F.when(exposed, F.col("orders"))).alias("exposed_orders"), F.count("owner").alias("exposed_customers"))
    return F.broadcast(names).join(figures, "subset", "left").select("column_set", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ("groups", "exposed_groups", "exposed_orders", "exposed_customers")])


def customer_returns(orders: DataFrame, customer: str = "customer_pseudonym") -> DataFrame:
    """For every two months, their customers and how many belong to both.

    The customers of a month are counted exactly and kept as a sketch; pairs of
    months are compared by their sketches, so orders are read once and never
    joined with each other. ``returning`` is exact while a month has fewer than
    ``2 ** SKETCH_POWER`` customers.
    """
    dated = orders.select(month_key(iso_date(F.col("sale_date"))).alias("month"), F.col(customer).alias("customer"))
    months = dated.where("month IS NOT NULL AND customer IS NOT NULL").distinct().groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"), F.theta_sketch_agg("customer", SKETCH_POWER).alias("sketch"))
    months = with_known_size(months, "monthly-customers")
    later = months.select(*[F.col(c).alias(f"later_{c}") for c in months.columns])
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "later_sketch"))
    return months.join(later, F.col("month") < F.col("later_month")).select(
        "month", "later_month", "customers", "later_customers",
        F.least(F.round(both).cast("bigint"), "customers", "later_customers").alias("returning"))


@table_job
def reidentification_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the published columns single out customers, for each combination of columns."""
    return reidentification_exposure(minimize(read_table(spark, tables_dir, "customer_orders"), EXAMPLE_KEYS))


@table_job
def customer_return_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each month who order again in each later month."""
    return customer_returns(minimize(read_table(spark, tables_dir, "customer_orders"), EXAMPLE_KEYS))
