"""History repair and landing diagnostics over whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.newrows import flag_stored
from landfall.operators.rows import ROW, copies, distinct_rows, pack, row_fields
from landfall.plans.staging import (
    CUSTOMER_COLUMNS,
    CUSTOMER_HISTORY,
    SALES_COLUMNS,
    SALES_FILE_COLUMNS,
    SALES_HISTORY,
    SALES_LANDING,
    STAGED_SALES_SQL,
    stage_sales,
)
from landfall.sources.tables import Lake


def history_duplicate_report(spark, root: str) -> DataFrame:
    """Every sales_history row stored more than once, with its number of copies."""
    lake = Lake(spark, root)
    return copies(lake.table(SALES_HISTORY).select(*SALES_COLUMNS)).filter(F.col("copies") >= 2)


def _compact(lake: Lake, name: str, columns) -> DataFrame:
    compacted = distinct_rows(lake.table(name).select(*columns))
    if lake.writable:
        lake.replace(name, compacted)
        return lake.table(name)
    return compacted


def compact_sales_history(spark, root: str, warehouse: str | None = None) -> DataFrame:
    """sales_history with one copy of each distinct row; replaces the table when writable.

    The replacement is written in full before the table is switched to it, so a
    failed run leaves the old table whole.
    """
    return _compact(Lake(spark, root, warehouse), SALES_HISTORY, SALES_COLUMNS)


def compact_customer_history(spark, root: str, warehouse: str | None = None) -> DataFrame:
    """customer_history with one copy of each distinct row, every version kept."""
    return _compact(Lake(spark, root, warehouse), CUSTOMER_HISTORY, CUSTOMER_COLUMNS)


def cross_drop_repeats(spark, root: str) -> DataFrame:
    """Record contents (the ten file columns as delivered) found in two or more files."""
    lake = Lake(spark, root)
    records = pack(lake.landing(SALES_LANDING), SALES_FILE_COLUMNS, keep=["file_path", "drop_date"])
    per_content = records.groupBy(ROW).agg(
        F.countDistinct("file_path").cast("long").alias("n_files"),
        F.min("drop_date").alias("first_drop"),
        F.max("drop_date").alias("last_drop"),
    ).filter(F.col("n_files") >= 2)
    landing = lake.landing(SALES_LANDING)
    return per_content.select(*row_fields(landing.schema, SALES_FILE_COLUMNS),
                              "n_files", "first_drop", "last_drop")


def order_version_conflicts(spark, root: str) -> DataFrame:
    """Order numbers delivered with two or more distinct contents (corrections)."""
    lake = Lake(spark, root)
    records = lake.landing(SALES_LANDING).filter(F.col("order_id").isNotNull())
    # Contents and files are counted apart: one aggregate with both would copy every record for each count.
    contents = pack(records, SALES_FILE_COLUMNS, keep=["order_id", "drop_date"]).groupBy("order_id", ROW).agg(
        F.min("drop_date").alias("first"), F.max("drop_date").alias("last"))
    versions = contents.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min("first").alias("first_drop"), F.max("last").alias("last_drop"),
    ).filter(F.col("n_versions") >= 2)
    files = records.select("order_id", "file_path").distinct().groupBy("order_id").agg(F.count("file_path").alias("n_files"))
    return versions.join(files, "order_id").select("order_id", "n_versions", "n_files", "first_drop", "last_drop")


def unloaded_drops(spark, root: str) -> DataFrame:
    """Per sales file: distinct staged rows, how many the warehouse holds, whether to load it."""
    lake = Lake(spark, root)
    staged = stage_sales(lake.landing(SALES_LANDING), keep=["file_path", "drop_date"])
    rows = pack(staged, SALES_COLUMNS, keep=["file_path", "drop_date"]).distinct()
    flagged = flag_stored(rows, lake.table(SALES_HISTORY), SALES_COLUMNS)
    per_file = flagged.groupBy("file_path", "drop_date").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count(F.when(F.col("stored"), 1)).cast("long").alias("stored_rows"),
    )
    return per_file.withColumn("needs_load", F.col("stored_rows") < F.col("distinct_rows"))


# Reference SQL (DuckDB) for the history jobs; GROUP BY and DISTINCT treat NULLs as equal.
_S = "order_id, id, createtime, product, quantity, unit_price, amount, payment, note, shop"
_F = "order_id, id, shop, createtime, product, quantity, unit_price, amount, payment, note"

HISTORY_DUPLICATE_REPORT_SQL = f"""
SELECT {_S}, count(*) AS copies FROM sales_history GROUP BY {_S} HAVING count(*) >= 2"""

COMPACT_SALES_HISTORY_SQL = f"SELECT DISTINCT {_S} FROM sales_history"

COMPACT_CUSTOMER_HISTORY_SQL = "SELECT DISTINCT id, customername, gender, age, email, phone, city FROM customer_history"

CROSS_DROP_REPEATS_SQL = f"""
SELECT {_F}, count(DISTINCT file_path) AS n_files, min(drop_date) AS first_drop, max(drop_date) AS last_drop
FROM sales_landing GROUP BY {_F} HAVING count(DISTINCT file_path) >= 2"""

ORDER_VERSION_CONFLICTS_SQL = f"""
WITH v AS (SELECT order_id, count(*) AS n_versions
           FROM (SELECT DISTINCT {_F} FROM sales_landing WHERE order_id IS NOT NULL) GROUP BY order_id),
f AS (SELECT order_id, count(DISTINCT file_path) AS n_files, min(drop_date) AS first_drop,
             max(drop_date) AS last_drop FROM sales_landing WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, n_versions, n_files, first_drop, last_drop FROM v JOIN f USING (order_id)
WHERE n_versions >= 2"""

UNLOADED_DROPS_SQL = f"""
WITH d AS (SELECT DISTINCT file_path, drop_date, {_S} FROM ({STAGED_SALES_SQL})),
h AS (SELECT DISTINCT {_S} FROM sales_history),
m AS (SELECT d.*, EXISTS (SELECT 1 FROM h WHERE h.order_id IS NOT DISTINCT FROM d.order_id
        AND h.id IS NOT DISTINCT FROM d.id AND h.createtime IS NOT DISTINCT FROM d.createtime
        AND h.product IS NOT DISTINCT FROM d.product AND h.quantity IS NOT DISTINCT FROM d.quantity
        AND h.unit_price IS NOT DISTINCT FROM d.unit_price AND h.amount IS NOT DISTINCT FROM d.amount
        AND h.payment IS NOT DISTINCT FROM d.payment AND h.note IS NOT DISTINCT FROM d.note
        AND h.shop IS NOT DISTINCT FROM d.shop) AS stored FROM d)
SELECT file_path, drop_date, count(*) AS distinct_rows, count(*) FILTER (WHERE stored) AS stored_rows,
       count(*) FILTER (WHERE stored) < count(*) AS needs_load
FROM m GROUP BY file_path, drop_date"""
