"""Checks over the delivery log (``drop_files``) of the landing bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.staging import (
    CUSTOMER_COLUMNS,
    CUSTOMER_LANDING,
    DROP_FILES,
    SALES_FILE_COLUMNS,
    SALES_LANDING,
)
from landfall.sources.tables import Lake

# The header line each dataset's files must start with, byte for byte.
EXPECTED_HEADERS = {
    "sales": ",".join(SALES_FILE_COLUMNS),
    "customers": ",".join(CUSTOMER_COLUMNS),
}


def expected_header(dataset_col: str = "dataset"):
    expr = None
    for name, header in EXPECTED_HEADERS.items():
        cond = F.col(dataset_col) == F.lit(name)
        expr = F.when(cond, F.lit(header)) if expr is None else expr.when(cond, F.lit(header))
    return expr


def utc_date(ts):
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def header_mismatch_files(spark, root: str) -> DataFrame:
    """Deliveries with no header (empty file) or a header other than the expected one."""
    deliveries = Lake(spark, root).landing(DROP_FILES)
    issue = (F.when(F.col("header").isNull(), F.lit("empty_file"))
             .when(~F.col("header").eqNullSafe(expected_header()), F.lit("header_mismatch")))
    return deliveries.select("file_path", "delivered_at", "dataset", "header", issue.alias("issue")) \
        .filter(F.col("issue").isNotNull())


def late_drop_files(spark, root: str) -> DataFrame:
    """Deliveries that landed (UTC calendar day) after the drop date in their path."""
    deliveries = Lake(spark, root).landing(DROP_FILES)
    late = F.datediff(utc_date(F.col("delivered_at")), F.col("drop_date"))
    return deliveries.select("file_path", "dataset", "drop_date", "delivered_at",
                             late.cast("int").alias("days_late")).filter(F.col("days_late") >= 1)


def redelivered_drop_files(spark, root: str) -> DataFrame:
    """Files delivered more than once, with their empty deliveries and first and last times."""
    deliveries = Lake(spark, root).landing(DROP_FILES)
    per_file = deliveries.groupBy("file_path").agg(
        F.max("dataset").alias("dataset"),
        F.count(F.lit(1)).cast("long").alias("deliveries"),
        F.count(F.when(F.col("header").isNull(), 1)).cast("long").alias("empty_deliveries"),
        F.min("delivered_at").alias("first_at"),
        F.max("delivered_at").alias("last_at"),
    )
    return per_file.filter(F.col("deliveries") >= 2)


def drop_coverage_by_day(spark, root: str) -> DataFrame:
    """Per feed and drop date: did a non-empty sales file and customer file arrive?"""
    deliveries = Lake(spark, root).landing(DROP_FILES)
    has = F.col("header").isNotNull()
    per_day = deliveries.groupBy(F.substring_index("file_path", "/", 1).alias("feed"), "drop_date").agg(
        F.coalesce(F.bool_or((F.col("dataset") == "sales") & has), F.lit(False)).alias("has_sales"),
        F.coalesce(F.bool_or((F.col("dataset") == "customers") & has), F.lit(False)).alias("has_customers"),
    )
    return per_day.withColumn("ready", F.col("has_sales") & F.col("has_customers"))


def drop_row_counts(spark, root: str) -> DataFrame:
    """Data records of every delivered file, 0 for header-only or empty files."""
    lake = Lake(spark, root)
    files = lake.landing(DROP_FILES).groupBy("file_path").agg(
        F.max("dataset").alias("dataset"), F.min("drop_date").alias("drop_date"),
        F.count(F.lit(1)).cast("long").alias("deliveries"))
    records = (lake.landing(SALES_LANDING).select("file_path", F.lit("sales").alias("_ds"))
               .unionByName(lake.landing(CUSTOMER_LANDING).select("file_path", F.lit("customers").alias("_ds")))
               .groupBy("file_path", "_ds").agg(F.count(F.lit(1)).alias("_n")))
    joined = files.join(records, (files["file_path"] == records["file_path"])
                        & (files["dataset"] == records["_ds"]), "left")
    return joined.select(files["file_path"], "dataset", "drop_date",
                         F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_records"), "deliveries")


# Reference SQL (DuckDB) for the delivery-log checks.
HEADER_MISMATCH_FILES_SQL = """
SELECT file_path, delivered_at, dataset, header,
       CASE WHEN header IS NULL THEN 'empty_file' ELSE 'header_mismatch' END AS issue
FROM drop_files
WHERE header IS NULL
   OR (dataset = 'sales' AND header <> 'order_id,id,shop,createtime,product,quantity,unit_price,amount,payment,note')
   OR (dataset = 'customers' AND header <> 'id,customername,gender,age,email,phone,city')"""

LATE_DROP_FILES_SQL = """
SELECT file_path, dataset, drop_date, delivered_at,
       CAST(date_diff('day', drop_date, CAST(timezone('UTC', delivered_at) AS DATE)) AS INTEGER) AS days_late
FROM drop_files WHERE CAST(timezone('UTC', delivered_at) AS DATE) > drop_date"""

REDELIVERED_DROP_FILES_SQL = """
SELECT file_path, max(dataset) AS dataset, count(*) AS deliveries,
       count(*) FILTER (WHERE header IS NULL) AS empty_deliveries,
       min(delivered_at) AS first_at, max(delivered_at) AS last_at
FROM drop_files GROUP BY file_path HAVING count(*) >= 2"""

DROP_COVERAGE_BY_DAY_SQL = """
SELECT split_part(file_path, '/', 1) AS feed, drop_date,
       coalesce(bool_or(dataset = 'sales' AND header IS NOT NULL), false) AS has_sales,
       coalesce(bool_or(dataset = 'customers' AND header IS NOT NULL), false) AS has_customers,
       coalesce(bool_or(dataset = 'sales' AND header IS NOT NULL), false)
         AND coalesce(bool_or(dataset = 'customers' AND header IS NOT NULL), false) AS ready
FROM drop_files GROUP BY 1, 2"""

DROP_ROW_COUNTS_SQL = """
WITH f AS (SELECT file_path, max(dataset) AS dataset, min(drop_date) AS drop_date, count(*) AS deliveries
           FROM drop_files GROUP BY file_path),
r AS (SELECT file_path, 'sales' AS dataset, count(*) AS n FROM sales_landing GROUP BY file_path
      UNION ALL SELECT file_path, 'customers', count(*) FROM customer_landing GROUP BY file_path)
SELECT f.file_path, f.dataset, f.drop_date, coalesce(r.n, 0) AS n_records, f.deliveries
FROM f LEFT JOIN r ON f.file_path = r.file_path AND f.dataset = r.dataset"""
