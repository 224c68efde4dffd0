"""Reports in SQL, written by whoever needs them, over warehouse tables under chosen names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from landfall.operators.views import run_sql
from landfall.plans.staging import CUSTOMER_HISTORY, SALES_HISTORY
from landfall.sources.tables import Lake, Source

TABLES = {"sales": SALES_HISTORY, "customers": CUSTOMER_HISTORY}

# Returned goods: units sold and returned of each product, and the known customers who returned some.
# Each buyer's units are added up before buyers are looked up, so no buyer has many rows there.
RETURNED_GOODS = """
WITH bought AS (
  SELECT product, id,
         sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS sold,
         sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS returned
  FROM (SELECT DISTINCT * FROM sales) GROUP BY product, id),
known AS (SELECT DISTINCT id, TRUE AS is_known FROM customers)
SELECT product, sum(sold) AS units_sold, sum(returned) AS units_returned,
       count(CASE WHEN returned > 0 AND is_known THEN 1 END) AS returners
FROM bought LEFT JOIN known ON bought.id = known.id
GROUP BY product"""


def sql_over_named_tables(spark, root: str, text: str = RETURNED_GOODS, tables: Mapping[str, str | Source] = TABLES,
                          warehouse: str | None = None) -> DataFrame:
    """The rows of a SQL query over named tables; by default the report of returned goods.

    ``tables`` gives each name in the text its table: one of the warehouse, one of
    the session's catalog, or a :class:`Source` with format and reader options.
    """
    lake = Lake(spark, root, warehouse)
    return run_sql(spark, text, {name: lake.find(table) for name, table in tables.items()})


SQL_OVER_NAMED_TABLES_SQL = """
WITH s AS (SELECT DISTINCT * FROM sales_history)
SELECT product, CAST(coalesce(sum(quantity) FILTER (quantity > 0), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(-sum(quantity) FILTER (quantity < 0), 0) AS BIGINT) AS units_returned,
       count(DISTINCT id) FILTER (quantity < 0 AND id IN (SELECT id FROM customer_history WHERE id IS NOT NULL)) AS returners
FROM s GROUP BY product"""
