"""Incremental loads: a day's drop into the append-only history tables.

The load of one dataset is: stage the day's records, keep one copy of each
distinct staged row, drop the rows the history already holds, append the
rest.  Both steps compare whole rows with NULL equal to NULL by default, so a
load is idempotent: running a day again appends nothing, and a restart after a
partial run finishes the work without repeating an append.  Plain SQL
equality (``null_safe=False``) is available too: a SQL ``=`` anti join,
which appends rows holding a NULL again each time they arrive.

Jobs take ``(spark, root)``: ``root`` holds the landing tables and the given
histories.  With ``warehouse`` set, histories are read from and appended to
that root and the mart is published there; without it a job computes the
same result read-only.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.audit import duplicate_audit, finish_audit
from landfall.operators.newrows import rows_not_in
from landfall.operators.rows import ROW, cast_like, distinct_rows, holds_null, pack
from landfall.operators.sizing import fits_broadcast
from landfall.plans.mart import join_mart
from landfall.plans.staging import (
    CUSTOMER_HISTORY,
    CUSTOMER_LANDING,
    MART,
    RUN_DATE_SQL,
    SALES_COLUMNS,
    SALES_HISTORY,
    SALES_LANDING,
    STAGED_SALES_SQL,
    as_date,
    customers_day,
    resolve_run_date,
    sales_day,
    stage_customers,
    stage_sales,
)
from landfall.sources.scratch import materialize_by
from landfall.sources.tables import Lake


@dataclass(frozen=True)
class Dataset:
    """One delivered dataset: its landing table, history table and staging."""

    name: str
    landing: str
    history: str
    date_column: str | None = None

    def stage(self, records: DataFrame, keep=()) -> DataFrame:
        if self.name == "sales":
            return stage_sales(records, parse_dates=True, keep=keep)
        return stage_customers(records, keep=keep)

    def day(self, lake: Lake, run_date) -> DataFrame:
        return sales_day(lake, run_date) if self.name == "sales" else customers_day(lake, run_date)


SALES = Dataset("sales", SALES_LANDING, SALES_HISTORY, date_column="createtime")
CUSTOMERS = Dataset("customers", CUSTOMER_LANDING, CUSTOMER_HISTORY)


def history_of(lake: Lake, dataset: Dataset, like: DataFrame) -> DataFrame:
    """The dataset's history; empty with the batch's schema when missing."""
    return lake.table(dataset.history, like=like)


def unstored_rows(lake: Lake, dataset: Dataset, batch: DataFrame, null_safe: bool = True) -> DataFrame:
    """Distinct rows of a staged ``batch`` that the dataset's history does not hold.

    The batch is aligned to the history's column names and types first;
    missing or extra columns, and casts that would change a value, fail.
    """
    history = history_of(lake, dataset, batch)
    order = batch.columns
    batch = cast_like(batch, history)
    rows = rows_not_in(batch, history, null_safe=null_safe, prune_on=dataset.date_column)
    return rows.select(*order)


def new_rows(lake: Lake, dataset: Dataset, run_date, null_safe: bool = True) -> DataFrame:
    """Distinct staged rows of ``run_date`` that the history does not hold."""
    return unstored_rows(lake, dataset, dataset.day(lake, run_date), null_safe)


def append_new_rows(lake: Lake, dataset: Dataset, run_date, null_safe: bool = True) -> DataFrame:
    """Compute the day's new rows and, on a writable lake, append them.

    The rows are frozen before the append, so the returned DataFrame keeps
    holding exactly what was appended.  An empty batch appends nothing.
    """
    rows = new_rows(lake, dataset, run_date, null_safe)
    if not lake.writable:
        return rows
    if not rows.isEmpty():
        lake.append(dataset.history, rows)
    return rows


# ---------------------------------------------------------------------------
# registered jobs


def dedup_sales_batch(spark, root: str, run_date=None) -> DataFrame:
    """One copy of each distinct staged sales row of a day (date parsed, shop recoded)."""
    lake = Lake(spark, root)
    return distinct_rows(sales_day(lake, resolve_run_date(lake, run_date)))


def new_sales_rows_null_safe(spark, root: str, run_date=None) -> DataFrame:
    """A day's distinct staged sales rows not stored yet, NULL equal to NULL."""
    lake = Lake(spark, root)
    return new_rows(lake, SALES, resolve_run_date(lake, run_date), null_safe=True)


def new_sales_rows_equality(spark, root: str, run_date=None) -> DataFrame:
    """Plain SQL ``=`` on all columns, so rows holding NULL always pass as new."""
    lake = Lake(spark, root)
    return new_rows(lake, SALES, resolve_run_date(lake, run_date), null_safe=False)


def new_customer_rows(spark, root: str, run_date=None) -> DataFrame:
    """A day's distinct customer rows not stored yet, flagging NULL-holding ones.

    ``null_holding`` marks rows that a plain-equality load would append again
    even when an identical row is stored.
    """
    lake = Lake(spark, root)
    rows = new_rows(lake, CUSTOMERS, resolve_run_date(lake, run_date), null_safe=True)
    return rows.withColumn("null_holding", holds_null(rows.columns))


def load_sales_increment(spark, root: str, run_date=None, warehouse: str | None = None,
                         null_safe: bool = True) -> DataFrame:
    """Append a day's new staged sales rows to sales_history; returns those rows."""
    lake = Lake(spark, root, warehouse)
    return append_new_rows(lake, SALES, resolve_run_date(lake, run_date), null_safe)


def load_customer_increment(spark, root: str, run_date=None, warehouse: str | None = None,
                            null_safe: bool = True) -> DataFrame:
    """Append a day's new customer rows to customer_history; returns those rows."""
    lake = Lake(spark, root, warehouse)
    return append_new_rows(lake, CUSTOMERS, resolve_run_date(lake, run_date), null_safe)


def publish(lake: Lake) -> DataFrame:
    """Rebuild the mart from both histories as they are now and replace it."""
    sales = lake.table(SALES_HISTORY)
    customers = lake.table(CUSTOMER_HISTORY)
    mart = join_mart(sales, customers, "inner")
    lake.overwrite(MART, mart)
    return lake.table(MART)


def daily_load(spark, root: str, run_date=None, warehouse: str | None = None,
               null_safe: bool = True) -> DataFrame:
    """Run one day end to end and return the rebuilt sales-customer mart.

    Appends the day's new sales rows, then its new customer rows, and only
    after both appends succeeded replaces the mart.  Rerunning a day appends
    nothing and gives the same mart.  Read-only, the mart is computed over
    the histories with the new rows stacked on them.
    """
    lake = Lake(spark, root, warehouse)
    day = resolve_run_date(lake, run_date)
    if lake.writable:
        append_new_rows(lake, SALES, day, null_safe)
        append_new_rows(lake, CUSTOMERS, day, null_safe)
        return publish(lake)
    sales_batch = SALES.day(lake, day)
    customer_batch = CUSTOMERS.day(lake, day)
    sales = lake.table(SALES_HISTORY, like=sales_batch)
    customers = lake.table(CUSTOMER_HISTORY, like=customer_batch)
    sales_all = sales.unionByName(new_rows(lake, SALES, day, null_safe))
    customers_all = customers.unionByName(new_rows(lake, CUSTOMERS, day, null_safe))
    return join_mart(sales_all, customers_all, "inner")


def records_in_range(lake: Lake, dataset: Dataset, from_date=None, to_date=None) -> DataFrame:
    records = lake.landing(dataset.landing)
    if from_date is not None:
        records = records.filter(F.col("drop_date") >= F.lit(as_date(from_date)))
    if to_date is not None:
        records = records.filter(F.col("drop_date") <= F.lit(as_date(to_date)))
    return records


def new_rows_by_first_day(lake: Lake, dataset: Dataset, from_date=None, to_date=None,
                          staged: DataFrame | None = None) -> DataFrame:
    """Distinct staged rows of a range of drops that the history lacks, with ``first_day``.

    ``first_day`` is the earliest drop date that delivered the row: the day whose
    load appends it when the days are loaded one by one in date order.  One
    aggregation and one anti join against history serve the whole range, and
    the rows are shuffled once for both.

    ``staged`` passes the range's staged rows if they are stored already.  They are
    then cheap to look at first: history is cut to their sale dates, and it is only
    scanned if they fit a broadcast.
    """
    stored = staged is not None
    if not stored:
        staged = dataset.stage(records_in_range(lake, dataset, from_date, to_date), keep=["drop_date"])
    columns = [c for c in staged.columns if c != "drop_date"]
    history = lake.table(dataset.history, like=staged.select(*columns))
    staged = cast_like(staged, history, keep=["drop_date"])
    rows = rows_not_in(staged, history, least="drop_date", small_batch=stored and fits_broadcast(staged),
                       prune_on=dataset.date_column if stored else None)
    return rows.withColumnRenamed("drop_date", "first_day")


def load_days(lake: Lake, dataset: Dataset, from_date=None, to_date=None) -> list[dt.date]:
    """Load every drop day of a range in date order; returns the days that appended rows.

    Each day appends exactly the rows its own daily load would (its distinct
    rows that neither the history nor an earlier day of the range holds), but
    the history is read once for the whole range instead of once per day.  A
    restart after a failed day recomputes from the history as it then is, so
    days already appended add nothing again.
    """
    rows = materialize_by(new_rows_by_first_day(lake, dataset, from_date, to_date), "first_day")
    days = [r["first_day"] for r in rows.select("first_day").distinct().orderBy("first_day").collect()]
    for day in days:
        lake.append(dataset.history, rows.filter(F.col("first_day") == F.lit(day)).drop("first_day"))
    return days


def drop_dates(lake: Lake, dataset: Dataset, from_date=None, to_date=None) -> list[dt.date]:
    """Distinct drop dates of a landing table within a range, ascending (one per day)."""
    records = records_in_range(lake, dataset, from_date, to_date)
    return [r["drop_date"] for r in records.select("drop_date").distinct().orderBy("drop_date").collect()]


def backfill_drops(spark, root: str, from_date=None, to_date=None, warehouse: str | None = None) -> DataFrame:
    """Load a range of past days of sales (default: every drop) and return the final history.

    On a writable lake the days of the range are appended in date order, each
    with the rows its daily load would append (:func:`load_days`), and the mart
    is rebuilt after the last day.  Read-only, the same final table is
    returned: the given rows plus the distinct staged rows of the range that
    the given history lacks; the order of the days does not change it.
    """
    lake = Lake(spark, root, warehouse)
    if lake.writable:
        load_days(lake, SALES, from_date, to_date)
        publish(lake)
        return lake.table(SALES_HISTORY).select(*SALES_COLUMNS)
    staged = stage_sales(records_in_range(lake, SALES, from_date, to_date))
    history = lake.table(SALES_HISTORY, like=staged)
    staged = cast_like(staged, history)
    return history.unionByName(rows_not_in(staged, history, small_batch=False))


# ---------------------------------------------------------------------------
# audits over every drop day


def staged_landing(lake: Lake, dataset: Dataset, parse_dates: bool = True) -> DataFrame:
    records = lake.landing(dataset.landing)
    if dataset.name == "sales":
        return stage_sales(records, parse_dates=parse_dates, keep=["drop_date"])
    return stage_customers(records, keep=["drop_date"])


def audit_batch_duplicates(spark, root: str) -> DataFrame:
    """Per dataset and drop day: does the staged batch hold repeated rows?

    Sales are staged with the shop recoded and the date still raw text.
    """
    lake = Lake(spark, root)
    parts = []
    for dataset in (SALES, CUSTOMERS):
        staged = staged_landing(lake, dataset, parse_dates=False)
        audit = duplicate_audit(staged, by=["drop_date"])
        parts.append(audit.select(F.lit(dataset.name).alias("dataset"), "drop_date",
                                  "total_rows", "distinct_rows", "duplicate_rows", "has_duplicates"))
    return parts[0].unionByName(parts[1])


def _days_and_history(lake: Lake, dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    """Each drop day's distinct staged rows with their number ``n``, and the stored rows; both packed."""
    staged = staged_landing(lake, dataset)
    columns = [c for c in staged.columns if c != "drop_date"]
    history = lake.table(dataset.history, like=staged.select(*columns))
    staged = cast_like(staged, history, keep=["drop_date"])
    per_row = pack(staged, columns, keep=["drop_date"]).groupBy("drop_date", ROW).agg(F.count(F.lit(1)).alias("n"))
    return per_row, pack(history, columns)


def _day_rows_against_history(lake: Lake, dataset: Dataset) -> DataFrame:
    """Per drop day: records, distinct staged rows and distinct rows new to the history."""
    per_row, history = _days_and_history(lake, dataset)
    flagged = per_row.join(history.distinct().withColumn("stored", F.lit(True)), ROW, "left")
    return flagged.groupBy("drop_date").agg(
        F.sum("n").alias("incoming_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("stored").isNull()).alias("new_rows"))


def _day_rows_and_stored_totals(lake: Lake, dataset: Dataset) -> DataFrame:
    """:func:`_day_rows_against_history` with the history's own totals, ``stored_rows`` and ``stored_distinct``.

    All come from one pass over the history: each row's deliveries are listed by day,
    so the history meets every row once, with its number of copies.
    """
    per_row, history = _days_and_history(lake, dataset)
    delivered = per_row.groupBy(ROW).agg(F.collect_list(F.struct("drop_date", "n")).alias("days"))
    stored = history.groupBy(ROW).agg(F.count(F.lit(1)).alias("copies"))
    met = delivered.join(stored, ROW, "full").select(
        "copies", F.explode(F.concat(
            F.transform(F.coalesce("days", F.array().cast("array<struct<drop_date:date,n:bigint>>")),
                        lambda d: F.struct(F.lit(False).alias("history"), d["drop_date"].alias("drop_date"), d["n"].alias("n"))),
            F.when(F.col("copies").isNull(), F.array().cast("array<struct<history:boolean,drop_date:date,n:bigint>>"))
            .otherwise(F.array(F.struct(F.lit(True).alias("history"), F.lit(None).cast("date").alias("drop_date"),
                                        F.col("copies").alias("n")))))).alias("day")).select("copies", "day.*")
    counted = met.groupBy("history", "drop_date").agg(
        F.sum("n").alias("incoming_rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("copies").isNull()).alias("new_rows"))
    # One row per day and one for the history: few enough for a window without keys.
    whole = Window.partitionBy()
    total = lambda c: F.coalesce(F.max(F.when(F.col("history"), F.col(c))).over(whole), F.lit(0))
    return counted.withColumn("stored_rows", total("incoming_rows")).withColumn("stored_distinct", total("distinct_rows")) \
        .where(~F.col("history")).drop("history")


def daily_load_audit(spark, root: str) -> DataFrame:
    """Per dataset and drop day: incoming rows, distinct rows and rows new to the warehouse.

    Every day is compared with the given history, not with earlier days' loads.
    """
    lake = Lake(spark, root)
    parts = []
    for dataset in (SALES, CUSTOMERS):
        by_day = _day_rows_against_history(lake, dataset)
        parts.append(by_day.select(
            F.lit(dataset.name).alias("dataset"), "drop_date", "incoming_rows", "distinct_rows",
            "new_rows", (F.col("incoming_rows") > F.col("distinct_rows")).alias("has_duplicates")))
    return parts[0].unionByName(parts[1])


def audit_against_history(spark, root: str) -> DataFrame:
    """Per dataset and drop day: does the day's batch stacked on the history hold repeats?

    The stack is never built: its row count is the batch's plus the history's,
    and its distinct rows are the history's distinct rows plus the batch's
    distinct rows the history lacks.  One pass over history serves every day.
    """
    lake = Lake(spark, root)
    parts = []
    for dataset in (SALES, CUSTOMERS):
        audit = _day_rows_and_stored_totals(lake, dataset).select(
            F.lit(dataset.name).alias("dataset"), "drop_date",
            (F.col("incoming_rows") + F.col("stored_rows")).alias("total_rows"),
            (F.col("new_rows") + F.col("stored_distinct")).alias("distinct_rows"))
        parts.append(finish_audit(audit))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above; EXCEPT is a NULL-safe set difference.

_S = "order_id, id, createtime, product, quantity, unit_price, amount, payment, note, shop"
_C = "id, customername, gender, age, email, phone, city"

DEDUP_SALES_BATCH_SQL = f"""
SELECT DISTINCT {_S} FROM ({STAGED_SALES_SQL}) WHERE drop_date = {RUN_DATE_SQL}"""

NEW_SALES_ROWS_NULL_SAFE_SQL = f"""
SELECT DISTINCT {_S} FROM ({STAGED_SALES_SQL}) WHERE drop_date = {RUN_DATE_SQL}
EXCEPT SELECT {_S} FROM sales_history"""

NEW_SALES_ROWS_EQUALITY_SQL = f"""
SELECT DISTINCT {_S} FROM ({STAGED_SALES_SQL}) b
WHERE drop_date = {RUN_DATE_SQL} AND NOT EXISTS (
  SELECT 1 FROM sales_history h
  WHERE h.order_id = b.order_id AND h.id = b.id AND h.createtime = b.createtime
    AND h.product = b.product AND h.quantity = b.quantity AND h.unit_price = b.unit_price
    AND h.amount = b.amount AND h.payment = b.payment AND h.note = b.note AND h.shop = b.shop)"""

LOAD_SALES_INCREMENT_SQL = NEW_SALES_ROWS_NULL_SAFE_SQL

LOAD_CUSTOMER_INCREMENT_SQL = f"""
SELECT DISTINCT {_C} FROM customer_landing WHERE drop_date = {RUN_DATE_SQL}
EXCEPT SELECT {_C} FROM customer_history"""

NEW_CUSTOMER_ROWS_SQL = f"""
SELECT *, (id IS NULL OR customername IS NULL OR gender IS NULL OR age IS NULL OR email IS NULL
           OR phone IS NULL OR city IS NULL) AS null_holding
FROM ({LOAD_CUSTOMER_INCREMENT_SQL})"""

DAILY_LOAD_SQL = f"""
WITH s AS (SELECT {_S} FROM sales_history UNION ALL ({NEW_SALES_ROWS_NULL_SAFE_SQL})),
     c AS (SELECT {_C} FROM customer_history UNION ALL ({LOAD_CUSTOMER_INCREMENT_SQL}))
SELECT s.*, c.customername, c.gender, c.age FROM s JOIN c ON s.id = c.id"""

BACKFILL_DROPS_SQL = f"""
SELECT {_S} FROM sales_history
UNION ALL (SELECT DISTINCT {_S} FROM ({STAGED_SALES_SQL}) EXCEPT SELECT {_S} FROM sales_history)"""

_RAW_SALES = f"""SELECT drop_date, order_id, id, createtime, product, quantity, unit_price, amount, payment,
  note, CASE shop WHEN 'AAA' THEN 'Shop1' WHEN 'BBB' THEN 'Shop2' WHEN 'CCC' THEN 'Shop3' ELSE 'Old' END AS shop
  FROM sales_landing"""

AUDIT_BATCH_DUPLICATES_SQL = f"""
WITH t AS (SELECT 'sales' AS dataset, drop_date, count(*) AS total_rows FROM sales_landing GROUP BY 2
           UNION ALL SELECT 'customers', drop_date, count(*) FROM customer_landing GROUP BY 2),
     d AS (SELECT 'sales' AS dataset, drop_date, count(*) AS distinct_rows
             FROM (SELECT DISTINCT * FROM ({_RAW_SALES})) GROUP BY 2
           UNION ALL SELECT 'customers', drop_date, count(*)
             FROM (SELECT DISTINCT drop_date, {_C} FROM customer_landing) GROUP BY 2)
SELECT t.dataset, t.drop_date, t.total_rows, d.distinct_rows, t.total_rows - d.distinct_rows AS duplicate_rows,
       t.total_rows > d.distinct_rows AS has_duplicates
FROM t JOIN d USING (dataset, drop_date)"""

_PER_DAY_NEW = f"""
WITH sd AS (SELECT DISTINCT drop_date, {_S} FROM ({STAGED_SALES_SQL})),
     cd AS (SELECT DISTINCT drop_date, {_C} FROM customer_landing),
     sn AS (SELECT drop_date, {_S} FROM sd EXCEPT SELECT drop_date, {_S} FROM sd SEMI JOIN (SELECT DISTINCT {_S} FROM sales_history) h
              ON sd.order_id IS NOT DISTINCT FROM h.order_id AND sd.id IS NOT DISTINCT FROM h.id
             AND sd.createtime IS NOT DISTINCT FROM h.createtime AND sd.product IS NOT DISTINCT FROM h.product
             AND sd.quantity IS NOT DISTINCT FROM h.quantity AND sd.unit_price IS NOT DISTINCT FROM h.unit_price
             AND sd.amount IS NOT DISTINCT FROM h.amount AND sd.payment IS NOT DISTINCT FROM h.payment
             AND sd.note IS NOT DISTINCT FROM h.note AND sd.shop IS NOT DISTINCT FROM h.shop),
     cn AS (SELECT drop_date, {_C} FROM cd EXCEPT SELECT drop_date, {_C} FROM cd SEMI JOIN (SELECT DISTINCT {_C} FROM customer_history) h
              ON cd.id IS NOT DISTINCT FROM h.id AND cd.customername IS NOT DISTINCT FROM h.customername
             AND cd.gender IS NOT DISTINCT FROM h.gender AND cd.age IS NOT DISTINCT FROM h.age
             AND cd.email IS NOT DISTINCT FROM h.email AND cd.phone IS NOT DISTINCT FROM h.phone
             AND cd.city IS NOT DISTINCT FROM h.city),
     days AS (
       SELECT 'sales' AS dataset, drop_date, count(*) AS incoming_rows FROM sales_landing GROUP BY 2
       UNION ALL SELECT 'customers', drop_date, count(*) FROM customer_landing GROUP BY 2),
     dist AS (SELECT 'sales' AS dataset, drop_date, count(*) AS distinct_rows FROM sd GROUP BY 2
              UNION ALL SELECT 'customers', drop_date, count(*) FROM cd GROUP BY 2),
     new AS (SELECT 'sales' AS dataset, drop_date, count(*) AS new_rows FROM sn GROUP BY 2
             UNION ALL SELECT 'customers', drop_date, count(*) FROM cn GROUP BY 2),
     per_day AS (SELECT days.dataset, days.drop_date, incoming_rows, distinct_rows,
                        coalesce(new_rows, 0) AS new_rows
                 FROM days JOIN dist USING (dataset, drop_date) LEFT JOIN new USING (dataset, drop_date))"""

DAILY_LOAD_AUDIT_SQL = _PER_DAY_NEW + """
SELECT dataset, drop_date, incoming_rows, distinct_rows, new_rows, incoming_rows > distinct_rows AS has_duplicates
FROM per_day"""

AUDIT_AGAINST_HISTORY_SQL = _PER_DAY_NEW + f""",
     ht AS (SELECT 'sales' AS dataset, (SELECT count(*) FROM sales_history) AS h_total,
                   (SELECT count(*) FROM (SELECT DISTINCT {_S} FROM sales_history)) AS h_distinct
            UNION ALL SELECT 'customers', (SELECT count(*) FROM customer_history),
                   (SELECT count(*) FROM (SELECT DISTINCT {_C} FROM customer_history)))
SELECT dataset, drop_date, incoming_rows + h_total AS total_rows, new_rows + h_distinct AS distinct_rows,
       incoming_rows + h_total - new_rows - h_distinct AS duplicate_rows,
       incoming_rows + h_total > new_rows + h_distinct AS has_duplicates
FROM per_day JOIN ht USING (dataset)"""
