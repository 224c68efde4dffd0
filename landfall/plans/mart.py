"""The reporting table: stored sales with their buyer's name, gender and age.

The join is on customer id.  With the inner join a sale without a known buyer
is absent, and a customer stored in several versions or copies repeats each of
their sales once per stored row.  The left join keeps unmatched sales with
NULL attributes.  Joins go through :func:`skew_safe_join`, so the walk-in
counter account, which holds a large share of all sales, is spread over
several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.customers import CURRENT_CUSTOMERS_SQL
from landfall.operators.joins import DEFAULT_ROWS_PER_TASK, enrich, without_match
from landfall.plans.staging import (
    CUSTOMER_COLUMNS,
    CUSTOMER_HISTORY,
    MART,
    MART_ATTRIBUTES,
    SALES_COLUMNS,
    SALES_HISTORY,
)
from landfall.sources.scratch import materialize
from landfall.sources.tables import Lake


def join_mart(sales: DataFrame, customers: DataFrame, how: str = "inner",
              rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """All sales columns in order, then customername, gender, age of the matching customer rows."""
    return enrich(sales.select(*SALES_COLUMNS), customers.select(*CUSTOMER_COLUMNS), "id",
                  MART_ATTRIBUTES, how, rows_per_task)


def _publish(lake: Lake, mart: DataFrame) -> DataFrame:
    if lake.writable:
        lake.overwrite(MART, mart)
        return lake.table(MART)
    return mart


def publish_mart(spark, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the mart with an inner join of the full histories and replace the mart table."""
    lake = Lake(spark, root, warehouse)
    return _publish(lake, join_mart(lake.table(SALES_HISTORY), lake.table(CUSTOMER_HISTORY), "inner"))


def publish_mart_left(spark, root: str, warehouse: str | None = None) -> DataFrame:
    """As :func:`publish_mart` but keeping sales without a known buyer (left join)."""
    lake = Lake(spark, root, warehouse)
    return _publish(lake, join_mart(lake.table(SALES_HISTORY), lake.table(CUSTOMER_HISTORY), "left"))


def publish_mart_current(spark, root: str, warehouse: str | None = None) -> DataFrame:
    """Each stored sale joined to its customer's current record only.

    The current record is one row per id, so no sale is repeated.
    """
    from landfall.plans.customers import latest_records

    lake = Lake(spark, root, warehouse)
    current = latest_records(lake)
    return _publish(lake, join_mart(lake.table(SALES_HISTORY), current, "inner"))


def mart_fanout(spark, root: str) -> DataFrame:
    """Per customer id: stored sales rows, stored customer rows and the mart rows they make.

    Both sides are reduced to one count per id before the join, so the join
    is over ids, not rows.
    """
    lake = Lake(spark, root)
    sales = lake.table(SALES_HISTORY).filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("sales_rows"))
    customers = lake.table(CUSTOMER_HISTORY).filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("customer_rows"))
    joined = sales.join(customers, "id", "inner")
    return joined.select("id", "sales_rows", "customer_rows",
                         (F.col("sales_rows") * F.col("customer_rows")).alias("mart_rows"))


def orphan_sales(spark, root: str) -> DataFrame:
    """Stored sales the inner-join mart drops: NULL id or an id no stored customer has."""
    lake = Lake(spark, root)
    sales = lake.table(SALES_HISTORY).select(*SALES_COLUMNS)
    missing = without_match(sales, lake.table(CUSTOMER_HISTORY).filter(F.col("id").isNotNull()), "id")
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).otherwise(F.lit("unknown_customer"))
    return missing.withColumn("reason", reason)


def _mart_is_current(lake: Lake) -> bool:
    """Whether the stored mart has as many rows as the stored histories join to."""
    sales = lake.table(SALES_HISTORY).groupBy("id").agg(F.count(F.lit(1)).alias("s"))
    customers = lake.table(CUSTOMER_HISTORY).groupBy("id").agg(F.count(F.lit(1)).alias("c"))
    pairs = sales.join(customers, "id").agg(F.coalesce(F.sum(F.col("s") * F.col("c")), F.lit(0))).first()[0]
    return lake.table(MART, like=join_mart(lake.table(SALES_HISTORY), lake.table(CUSTOMER_HISTORY))).count() == pairs


def publish_mart_incremental(spark, root: str, run_date=None, warehouse: str | None = None) -> DataFrame:
    """Bring the mart up to date after a day's load by adding only the new pairs.

    The new pairs are: new sales with every customer row of their id (old and
    new), and old sales with the new customer rows of their id.  On a
    writable lake the pairs are stored first, then the new rows are appended to
    both histories and the pairs to the mart; unchanged mart rows are not
    rewritten.  A mart that lacks pairs of rows already stored (another job
    loaded them, or a run stopped before its last append) is first rebuilt.
    """
    from landfall.plans.loading import CUSTOMERS, SALES, new_rows
    from landfall.plans.staging import resolve_run_date

    lake = Lake(spark, root, warehouse)
    day = resolve_run_date(lake, run_date)
    old_sales, old_customers = lake.table(SALES_HISTORY), lake.table(CUSTOMER_HISTORY)
    if lake.writable and not _mart_is_current(lake):
        lake.overwrite(MART, join_mart(old_sales, old_customers))
    sales_new, customers_new = new_rows(lake, SALES, day), new_rows(lake, CUSTOMERS, day)
    all_customers = old_customers.select(*CUSTOMER_COLUMNS).unionByName(customers_new)
    added = join_mart(sales_new, all_customers).unionByName(join_mart(old_sales, customers_new))
    if not lake.writable:
        return join_mart(old_sales, old_customers).unionByName(added)
    added = materialize(added)
    for table, rows in ((SALES_HISTORY, sales_new), (CUSTOMER_HISTORY, customers_new), (MART, added)):
        if not rows.isEmpty():
            lake.append(table, rows)
    return lake.table(MART)


# Reference SQL (DuckDB) for the mart jobs.
_S = "order_id, id, createtime, product, quantity, unit_price, amount, payment, note, shop"

PUBLISH_MART_SQL = f"""
SELECT s.{_S.replace(', ', ', s.')}, c.customername, c.gender, c.age
FROM sales_history s JOIN customer_history c ON s.id = c.id"""

PUBLISH_MART_LEFT_SQL = f"""
SELECT s.{_S.replace(', ', ', s.')}, c.customername, c.gender, c.age
FROM sales_history s LEFT JOIN customer_history c ON s.id = c.id"""

PUBLISH_MART_CURRENT_SQL = f"""
SELECT s.{_S.replace(', ', ', s.')}, c.customername, c.gender, c.age
FROM sales_history s JOIN ({CURRENT_CUSTOMERS_SQL}) c ON s.id = c.id"""

MART_FANOUT_SQL = """
SELECT s.id, s.n AS sales_rows, c.n AS customer_rows, s.n * c.n AS mart_rows
FROM (SELECT id, count(*) AS n FROM sales_history WHERE id IS NOT NULL GROUP BY id) s
JOIN (SELECT id, count(*) AS n FROM customer_history WHERE id IS NOT NULL GROUP BY id) c ON s.id = c.id"""

ORPHAN_SALES_SQL = f"""
SELECT {_S}, CASE WHEN id IS NULL THEN 'null_id' ELSE 'unknown_customer' END AS reason
FROM sales_history
WHERE id IS NULL OR id NOT IN (SELECT id FROM customer_history WHERE id IS NOT NULL)"""
