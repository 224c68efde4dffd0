"""Staging a day's drop: the rows a load compares and appends.

Sales records keep their file columns, the shop code is replaced by its
label and moved last, and (for loading) the raw ``createtime`` text becomes a
date.  Customer records pass through unchanged.  Landing tables carry three
bookkeeping columns (``file_path``, ``record_no``, ``drop_date``) that are not
part of a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.codes import SHOP_DEFAULT, SHOP_LABELS, recode
from landfall.functions.dates import lenient_day_first_date
from landfall.sources.tables import Lake

SALES_FILE_COLUMNS = ["order_id", "id", "shop", "createtime", "product", "quantity",
                      "unit_price", "amount", "payment", "note"]
SALES_COLUMNS = ["order_id", "id", "createtime", "product", "quantity", "unit_price",
                 "amount", "payment", "note", "shop"]
CUSTOMER_COLUMNS = ["id", "customername", "gender", "age", "email", "phone", "city"]
MART_ATTRIBUTES = ["customername", "gender", "age"]
BOOKKEEPING = ["file_path", "record_no", "drop_date"]

SALES_LANDING = "sales_landing"
CUSTOMER_LANDING = "customer_landing"
SALES_HISTORY = "sales_history"
CUSTOMER_HISTORY = "customer_history"
DROP_FILES = "drop_files"
SHOP_CODES = "shop_codes"
MART = "sales_mart"


def file_columns(records: DataFrame) -> list[str]:
    """A landing table's own file columns: everything but the bookkeeping columns."""
    return [c for c in records.columns if c not in BOOKKEEPING]


def stage_sales(records: DataFrame, parse_dates: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Sales rows as loaded: shop replaced by its label and moved last, createtime a date.

    Columns other than shop and createtime pass through unchanged, including
    any a file carries beyond the known ones.  With ``parse_dates=False`` the
    raw createtime text is kept, as in the staged file.
    """
    columns = [c for c in file_columns(records) if c not in set(keep)]
    out = []
    for c in columns:
        if c == "shop":
            continue
        if c == "createtime" and parse_dates:
            out.append(lenient_day_first_date("createtime").alias("createtime"))
        else:
            out.append(F.col(f"`{c}`"))
    shop = recode("shop", SHOP_LABELS, SHOP_DEFAULT).alias("shop")
    return records.select(*keep, *out, shop)


def stage_customers(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Customer rows exactly as delivered (every file column, unchanged)."""
    return records.select(*keep, *[F.col(f"`{c}`") for c in file_columns(records) if c not in set(keep)])


def on_day(records: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Landing records of one drop date (pushed down to the Parquet scan)."""
    return records.filter(F.col("drop_date") == F.lit(as_date(run_date)))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def latest_drop_date(lake: Lake) -> dt.date:
    """The newest drop date in the sales landing table: the day a daily run loads."""
    row = lake.landing(SALES_LANDING).agg(F.max("drop_date").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("the sales landing table holds no drop")
    return row["d"]


def resolve_run_date(lake: Lake, run_date: dt.date | str | None) -> dt.date:
    return latest_drop_date(lake) if run_date is None else as_date(run_date)


def sales_day(lake: Lake, run_date: dt.date | str, parse_dates: bool = True) -> DataFrame:
    return stage_sales(on_day(lake.landing(SALES_LANDING), run_date), parse_dates)


def customers_day(lake: Lake, run_date: dt.date | str) -> DataFrame:
    return stage_customers(on_day(lake.landing(CUSTOMER_LANDING), run_date))


def ingest_sales_drop(spark, root: str, run_date=None, warehouse: str | None = None) -> DataFrame:
    """Stage one day's sales files of every feed: shop recoded and last, createtime raw.

    With a writable ``warehouse`` the staged batch is also written there as
    ``staged_sales`` (replacing the previous day's batch).
    """
    lake = Lake(spark, root, warehouse)
    batch = sales_day(lake, resolve_run_date(lake, run_date), parse_dates=False)
    if lake.writable:
        lake.overwrite("staged_sales", batch)
        return lake.table("staged_sales")
    return batch


def ingest_customer_drop(spark, root: str, run_date=None, warehouse: str | None = None) -> DataFrame:
    """Stage one day's customer files of every feed, unchanged; copies kept."""
    lake = Lake(spark, root, warehouse)
    batch = customers_day(lake, resolve_run_date(lake, run_date))
    if lake.writable:
        lake.overwrite("staged_customers", batch)
        return lake.table("staged_customers")
    return batch


# Reference SQL (DuckDB dialect) stating what the staging jobs return, over the
# landing tables registered as views under their own names.  The run date is the
# newest sales drop date, as in the jobs' default.
RUN_DATE_SQL = "(SELECT max(drop_date) FROM sales_landing)"

# Lenient day-first reading of a sales_landing.createtime text.
LENIENT_DATE_SQL = (
    r"CAST(CASE WHEN regexp_matches(createtime, '^\s*\d{1,2}/\d{1,2}/\d{4}(\D|$)') "
    r"THEN try_strptime(regexp_extract(createtime, '^\s*(\d{1,2}/\d{1,2}/\d{4})', 1), '%d/%m/%Y') END AS DATE)"
)
# Shop code to label, anything else (NULL too) to 'Old'.
SHOP_LABEL_SQL = "CASE shop WHEN 'AAA' THEN 'Shop1' WHEN 'BBB' THEN 'Shop2' WHEN 'CCC' THEN 'Shop3' ELSE 'Old' END"

# Every sales record staged for loading, with its drop date and file.
STAGED_SALES_SQL = f"""
SELECT order_id, id, {LENIENT_DATE_SQL} AS createtime, product, quantity, unit_price, amount,
       payment, note, {SHOP_LABEL_SQL} AS shop, drop_date, file_path
FROM sales_landing"""

INGEST_SALES_DROP_SQL = f"""
SELECT order_id, id, createtime, product, quantity, unit_price, amount, payment, note,
       {SHOP_LABEL_SQL} AS shop
FROM sales_landing WHERE drop_date = {RUN_DATE_SQL}"""

INGEST_CUSTOMER_DROP_SQL = f"""
SELECT id, customername, gender, age, email, phone, city
FROM customer_landing WHERE drop_date = {RUN_DATE_SQL}"""


def ingest_sales_files(spark, root: str, run_date, warehouse: str | None = None) -> DataFrame:
    """Stage one day's sales CSV files of every feed, read from the dated folder layout.

    ``root`` is the folder of CSV drops.  The files are read with the declared
    column types (each file's header is checked against them) from
    ``<root>/<feed>/<yyyy-MM-dd>/data_sales_<d>.csv``
    only; the shop is recoded and moved last and createtime stays raw text.
    With a writable ``warehouse`` the staged batch replaces ``staged_sales``.
    """
    from landfall.sources.csvfiles import SALES_FILE_SCHEMA, SALES_STEM, read_day

    records = read_day(spark, root, SALES_STEM, as_date(run_date), SALES_FILE_SCHEMA)
    batch = stage_sales(records.drop("file_path"), parse_dates=False)
    if warehouse is not None:
        lake = Lake(spark, root, warehouse)
        lake.overwrite("staged_sales", batch)
        return lake.table("staged_sales")
    return batch


def ingest_customer_files(spark, root: str, run_date, warehouse: str | None = None) -> DataFrame:
    """Stage one day's customer CSV files of every feed, unchanged, from the dated layout under ``root``."""
    from landfall.sources.csvfiles import CUSTOMER_FILE_SCHEMA, CUSTOMER_STEM, read_day

    records = read_day(spark, root, CUSTOMER_STEM, as_date(run_date), CUSTOMER_FILE_SCHEMA)
    batch = stage_customers(records.drop("file_path"))
    if warehouse is not None:
        lake = Lake(spark, root, warehouse)
        lake.overwrite("staged_customers", batch)
        return lake.table("staged_customers")
    return batch
