"""Data quality of the delivered records: dates, shop codes and record validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import lenient_day_first_date, strict_day_first_date, strict_day_first_timestamp
from landfall.plans.staging import (
    CUSTOMER_LANDING,
    LENIENT_DATE_SQL,
    RUN_DATE_SQL,
    SALES_LANDING,
    SHOP_CODES,
    on_day,
    resolve_run_date,
)
from landfall.functions.codes import SHOP_DEFAULT, SHOP_LABELS
from landfall.sources.scratch import materialize
from landfall.sources.tables import Lake


def _texts(lake: Lake) -> DataFrame:
    """Distinct createtime texts with their record counts; parsing runs once per text."""
    return lake.landing(SALES_LANDING).groupBy(F.col("createtime").alias("createtime_text")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"))


def parse_createtime(spark, root: str) -> DataFrame:
    """Every distinct raw sale-date text with its lenient day-first date and record count."""
    texts = _texts(Lake(spark, root))
    return texts.select("createtime_text", lenient_day_first_date("createtime_text").alias("sale_date"), "n_rows")


def coerce_createtime_timestamp(spark, root: str) -> DataFrame:
    """Every distinct raw sale-date text with its strict midnight timestamp and record count."""
    texts = _texts(Lake(spark, root))
    return texts.select("createtime_text", strict_day_first_timestamp("createtime_text").alias("sale_ts"),
                        "n_rows")


def date_parser_disagreements(spark, root: str) -> DataFrame:
    """Raw date texts on which the lenient and strict day-first readings differ."""
    texts = _texts(Lake(spark, root)).filter(F.col("createtime_text").isNotNull())
    both = texts.select("createtime_text",
                        lenient_day_first_date("createtime_text").alias("lenient_date"),
                        strict_day_first_date("createtime_text").alias("strict_date"), "n_rows")
    return both.filter(~F.col("lenient_date").eqNullSafe(F.col("strict_date")))


def sales_arrival_lag(spark, root: str) -> DataFrame:
    """Per drop date and lag in days (drop date minus lenient sale date), the record count."""
    records = Lake(spark, root).landing(SALES_LANDING)
    lag = F.datediff(F.col("drop_date"), lenient_day_first_date("createtime")).cast("int")
    return records.groupBy("drop_date", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).cast("long").alias("n_records"))


def shop_recode_coverage(spark, root: str) -> DataFrame:
    """Every raw shop code as delivered, its label from ``shop_codes`` and its record count.

    ``shop_codes`` is a fixed code list that does not grow with the data, so it
    is broadcast; codes it lacks, and NULL, get the default label.
    """
    lake = Lake(spark, root)
    codes = lake.landing(SHOP_CODES).select(F.col("code"), F.col("label"))
    raw = lake.landing(SALES_LANDING).groupBy(F.col("shop").alias("shop_raw")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"))
    joined = raw.join(F.broadcast(codes), raw["shop_raw"] == codes["code"], "left")
    return joined.select("shop_raw", F.coalesce(F.col("label"), F.lit(SHOP_DEFAULT)).alias("label"),
                         F.col("code").isNotNull().alias("mapped"), "n_rows")


def _reasons(records: DataFrame, checks: dict) -> DataFrame:
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                       lambda r: r.isNotNull())
    return records.select("file_path", "record_no", F.explode(reasons).alias("reason"))


def sales_checks() -> dict:
    # Reasons a sales record cannot be loaded meaningfully.
    return {
        "missing_customer": F.col("id").isNull(),
        "bad_date": lenient_day_first_date("createtime").isNull(),
        "unknown_shop": ~F.coalesce(F.col("shop").isin(*SHOP_LABELS.keys()), F.lit(False)),
        "missing_amount": F.col("amount").isNull(),
    }


def customer_checks() -> dict:
    # Reasons a customer record cannot be loaded meaningfully.
    return {
        "missing_id": F.col("id").isNull(),
        "missing_name": F.col("customername").isNull() | F.col("customername").rlike(r"^\s*\z"),
        "bad_age": F.col("age").isNull() | (F.col("age") < 0) | (F.col("age") > 120),
    }


def passing(records: DataFrame, checks: dict) -> DataFrame:
    """Records to which no check applies: the ones to pass on to loading."""
    failed = None
    for cond in checks.values():
        c = F.coalesce(cond, F.lit(True))
        failed = c if failed is None else failed | c
    return records.filter(~failed)


# A record's place in its file and the reason: a repeated validation finds the same ones.
FAILURE_KEY = ["file_path", "record_no", "reason"]


def _validate(lake: Lake, landing: str, checks: dict, run_date, quarantine: str, accepted: str) -> DataFrame:
    records = on_day(lake.landing(landing), resolve_run_date(lake, run_date))
    failures = _reasons(records, checks)
    if lake.writable:
        failures = materialize(failures)
        known = lake.table(quarantine, like=failures).select(*FAILURE_KEY)
        unknown = materialize(failures.join(known, FAILURE_KEY, "left_anti").select(*failures.columns))
        if not unknown.isEmpty():
            lake.append(quarantine, unknown)
        lake.overwrite(accepted, passing(records, checks))
    return failures


def validate_sales_drop(spark, root: str, run_date=None, warehouse: str | None = None) -> DataFrame:
    """One row per (record, reason) for a day's sales records that fail a check.

    On a writable lake the failures are appended to ``sales_quarantine`` and
    the day's records without a reason replace ``sales_accepted``, the batch
    passed on to loading (:func:`passing` with :func:`sales_checks`).
    """
    return _validate(Lake(spark, root, warehouse), SALES_LANDING, sales_checks(), run_date, "sales_quarantine",
                     "sales_accepted")


def validate_customer_drop(spark, root: str, run_date=None, warehouse: str | None = None) -> DataFrame:
    """One row per (record, reason) for a day's customer records without usable id, name or age.

    On a writable lake failures go to ``customer_quarantine`` and the passing
    records replace ``customers_accepted``.
    """
    return _validate(Lake(spark, root, warehouse), CUSTOMER_LANDING, customer_checks(), run_date,
                     "customer_quarantine", "customers_accepted")


# Reference SQL (DuckDB) for the quality jobs.

STRICT_TIMESTAMP_SQL = (
    r"CASE WHEN regexp_full_match(createtime, '\d{1,2}/\d{1,2}/\d{4}') "
    r"THEN try_strptime(createtime, '%d/%m/%Y') END"
)

PARSE_CREATETIME_SQL = f"""
SELECT createtime AS createtime_text, {LENIENT_DATE_SQL} AS sale_date, count(*) AS n_rows
FROM sales_landing GROUP BY createtime"""

COERCE_CREATETIME_TIMESTAMP_SQL = f"""
SELECT createtime AS createtime_text, {STRICT_TIMESTAMP_SQL} AS sale_ts, count(*) AS n_rows
FROM sales_landing GROUP BY createtime"""

DATE_PARSER_DISAGREEMENTS_SQL = f"""
SELECT * FROM (
  SELECT createtime AS createtime_text, {LENIENT_DATE_SQL} AS lenient_date,
         CAST({STRICT_TIMESTAMP_SQL} AS DATE) AS strict_date, count(*) AS n_rows
  FROM sales_landing WHERE createtime IS NOT NULL GROUP BY createtime)
WHERE lenient_date IS DISTINCT FROM strict_date"""

SALES_ARRIVAL_LAG_SQL = f"""
SELECT drop_date, CAST(date_diff('day', {LENIENT_DATE_SQL}, drop_date) AS INTEGER) AS lag_days,
       count(*) AS n_records
FROM sales_landing GROUP BY 1, 2"""

SHOP_RECODE_COVERAGE_SQL = """
SELECT r.shop_raw, coalesce(c.label, 'Old') AS label, c.code IS NOT NULL AS mapped, r.n_rows
FROM (SELECT shop AS shop_raw, count(*) AS n_rows FROM sales_landing GROUP BY shop) r
LEFT JOIN shop_codes c ON r.shop_raw = c.code"""

VALIDATE_SALES_DROP_SQL = f"""
WITH d AS (SELECT *, {LENIENT_DATE_SQL} AS parsed FROM sales_landing WHERE drop_date = {RUN_DATE_SQL})
SELECT file_path, record_no, 'missing_customer' AS reason FROM d WHERE id IS NULL
UNION ALL SELECT file_path, record_no, 'bad_date' FROM d WHERE parsed IS NULL
UNION ALL SELECT file_path, record_no, 'unknown_shop' FROM d
  WHERE shop IS NULL OR shop NOT IN ('AAA', 'BBB', 'CCC')
UNION ALL SELECT file_path, record_no, 'missing_amount' FROM d WHERE amount IS NULL"""

VALIDATE_CUSTOMER_DROP_SQL = rf"""
WITH d AS (SELECT * FROM customer_landing WHERE drop_date = {RUN_DATE_SQL})
SELECT file_path, record_no, 'missing_id' AS reason FROM d WHERE id IS NULL
UNION ALL SELECT file_path, record_no, 'missing_name' FROM d
  WHERE customername IS NULL OR regexp_full_match(customername, '\s*')
UNION ALL SELECT file_path, record_no, 'bad_age' FROM d WHERE age IS NULL OR age < 0 OR age > 120"""
