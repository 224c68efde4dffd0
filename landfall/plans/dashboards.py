"""Dashboard tables over the stored sales (and the mart).

Most reports count each distinct stored row once, so rows appended twice by
repeated loads do not inflate them.  Copies fold away in a partial aggregate
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.keys import city_key
from landfall.operators.rows import distinct_rows
from landfall.operators.views import preview
from landfall.plans.customers import latest_records
from landfall.plans.staging import CUSTOMER_HISTORY, SALES_COLUMNS, SALES_HISTORY
from landfall.sources.tables import Lake


def money_sum(c: str):
    """Exact sum of a money column, as a double.

    Summing doubles depends on the order rows arrive in, so two equal totals
    can differ in the last bit and break ties at random.  Adding the values as
    decimals is exact and order-free; the result is converted back once.
    """
    return F.sum(F.col(c).cast("decimal(38,10)")).cast("double")


def distinct_sales(lake: Lake) -> DataFrame:
    return distinct_rows(lake.table(SALES_HISTORY).select(*SALES_COLUMNS))


def sales_daily_by_shop(spark, root: str) -> DataFrame:
    """Per sale date and shop label: sales, total amount and distinct buyers."""
    sales = distinct_sales(Lake(spark, root))
    return sales.groupBy("createtime", "shop").agg(
        F.count(F.lit(1)).cast("long").alias("n_sales"),
        F.sum("amount").alias("total_amount"),
        F.countDistinct("id").cast("long").alias("buyers"),
    )


def sales_per_id(lake: Lake) -> DataFrame:
    """``id``, ``n_sales`` and ``amount`` (an exact decimal) of all stored sales with a customer id.

    Summed before customers are joined: an id with very many sales is one row then.
    """
    return lake.table(SALES_HISTORY).where("id IS NOT NULL").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_sales"), F.sum(F.col("amount").cast("decimal(38,10)")).alias("amount"))


def sales_by_gender_age_band(spark, root: str) -> DataFrame:
    """Mart rows and amount by normalised gender and ten-year age band."""
    lake = Lake(spark, root)
    mart = sales_per_id(lake).join(lake.table(CUSTOMER_HISTORY).select("id", "gender", "age"), "id")
    g = F.upper(F.trim(F.col("gender")))
    gender = F.when(g == "FEMALE", F.lit("F")).when(g == "MALE", F.lit("M")).otherwise(g)
    band = (F.floor(F.col("age") / F.lit(10)) * 10).cast("int")
    return mart.groupBy(gender.alias("gender_group"), band.alias("age_band")).agg(
        F.sum("n_sales").alias("n_rows"), F.sum("amount").cast("double").alias("total_amount"))


def buyer_totals(lake: Lake) -> DataFrame:
    sales = distinct_sales(lake).filter(F.col("id").isNotNull())
    return sales.groupBy("id").agg(
        F.countDistinct("order_id").cast("long").alias("n_orders"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.sum("amount").alias("total_amount"),
        F.min("createtime").alias("first_date"),
        F.max("createtime").alias("last_date"),
    )


def customer_spend_summary(spark, root: str) -> DataFrame:
    """Per buyer: orders, distinct rows, total spent, first and last purchase dates."""
    return buyer_totals(Lake(spark, root))


def top_customers_by_spend(spark, root: str, n: int = 10) -> DataFrame:
    """The ``n`` buyers with the highest total amount; ties go to the smaller id.

    ``orderBy().limit()`` plans a per-partition top-n merged once, so only
    ``n`` rows per partition travel.
    """
    sales = distinct_sales(Lake(spark, root)).filter(F.col("id").isNotNull())
    totals = sales.groupBy("id").agg(money_sum("amount").alias("total_amount")).filter(
        F.col("total_amount").isNotNull())
    order = [F.col("total_amount").desc(), F.col("id").asc()]
    top = totals.orderBy(*order).limit(n)
    # The window runs over the n rows already selected.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "total_amount")


def repeat_buyers(spark, root: str) -> DataFrame:
    """Buyers with purchases on at least two different days."""
    sales = Lake(spark, root).table(SALES_HISTORY).filter(
        F.col("id").isNotNull() & F.col("createtime").isNotNull())
    per_buyer = sales.groupBy("id").agg(
        F.countDistinct("createtime").cast("long").alias("n_days"),
        F.min("createtime").alias("first_date"), F.max("createtime").alias("last_date"))
    return per_buyer.filter(F.col("n_days") >= 2)


def first_purchase_cohorts(spark, root: str) -> DataFrame:
    """Buyers by month of first purchase, counted in every month they bought."""
    sales = Lake(spark, root).table(SALES_HISTORY).filter(
        F.col("id").isNotNull() & F.col("createtime").isNotNull())
    active = sales.select("id", F.trunc("createtime", "month").alias("activity_month")).distinct()
    cohorts = active.groupBy("id").agg(F.min("activity_month").alias("cohort_month"))
    return active.join(cohorts, "id").groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).cast("long").alias("buyers"))


def preview_latest_sales(spark, root: str, n: int = 20) -> DataFrame:
    """The ``n`` most recent stored sales in a fixed total order, numbered from 1."""
    sales = Lake(spark, root).table(SALES_HISTORY).select(*SALES_COLUMNS)
    order = [F.col("createtime").desc_nulls_last(), F.col("order_id").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ["id", "product", "quantity", "unit_price", "amount",
                                             "payment", "note", "shop"]]
    return preview(sales, n, order)


def _day_amounts(lake: Lake) -> DataFrame:
    sales = distinct_sales(lake).filter(F.col("createtime").isNotNull())
    return sales.groupBy("shop", "createtime").agg(
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("day_amount"))


def shop_running_totals(spark, root: str) -> DataFrame:
    """Per shop and sale date: the day's amount and the running total up to that date.

    The window runs over one row per shop and date, after aggregation.
    """
    days = _day_amounts(Lake(spark, root))
    running = Window.partitionBy("shop").orderBy("createtime").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("shop", "createtime", "day_amount",
                       F.sum("day_amount").over(running).alias("running_amount"))


def shop_day_over_day(spark, root: str) -> DataFrame:
    """Per shop and sale date: the amount, the previous calendar day's amount and the change."""
    days = _day_amounts(Lake(spark, root))
    prev = days.select("shop", F.date_add("createtime", 1).alias("createtime"),
                       F.col("day_amount").alias("prev_amount"))
    joined = days.join(prev, ["shop", "createtime"], "left")
    return joined.select("shop", "createtime", "day_amount", "prev_amount",
                         (F.col("day_amount") - F.col("prev_amount")).alias("change"))


def product_sales_by_shop(spark, root: str) -> DataFrame:
    """Product mix per shop: sales, units, amount and rank by amount within the shop."""
    sales = distinct_sales(Lake(spark, root))
    per_product = sales.groupBy("shop", "product").agg(
        F.count(F.lit(1)).cast("long").alias("n_sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("total_amount"))
    rank = Window.partitionBy("shop").orderBy(F.col("total_amount").desc(), F.col("product").asc_nulls_last())
    return per_product.withColumn("rank_in_shop", F.row_number().over(rank).cast("int"))


def payment_mix_by_shop(spark, root: str) -> DataFrame:
    """Each shop's sales split by payment method, with the share of the shop's sales."""
    sales = distinct_sales(Lake(spark, root))
    per_payment = sales.groupBy("shop", "payment").agg(F.count(F.lit(1)).cast("long").alias("n_sales"))
    shop_total = F.sum("n_sales").over(Window.partitionBy("shop"))
    return per_payment.withColumn("share", F.col("n_sales") / shop_total)


# approximate reports ---------------------------------------------------------


def approx_distinct_buyers_by_shop_day(spark, root: str, precision: int = 14) -> DataFrame:
    """Estimated distinct buyers per sale date and shop (HyperLogLog sketches).

    Each map task merges a fixed-size sketch per group, so the cost does not
    grow with the number of buyers.  ``precision`` is the base-2 logarithm of a
    sketch's size; 14 gives a relative standard error under 1%, and small counts
    are exact.  A group without known buyers has 0.
    """
    sales = Lake(spark, root).table(SALES_HISTORY)
    return sales.groupBy("createtime", "shop").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", precision)), F.lit(0)).cast("double").alias("buyers_est"))


def approx_amount_quantiles_by_shop(spark, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile amount per shop from quantile summaries.

    Rank error is at most n / ``accuracy``; each value is an actual amount.
    """
    sales = distinct_sales(Lake(spark, root)).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    per_shop = sales.groupBy("shop").agg(F.count(F.lit(1)).cast("long").alias("n_amounts"), q.alias("_q"))
    return per_shop.select("shop", "n_amounts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                           F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_customers(spark, root: str, min_share: float = 0.01) -> DataFrame:
    """Customer ids holding at least ``min_share`` of all delivered sales records.

    Per-id counts are computed exactly with a partial aggregate (one row per
    id per task before the shuffle), so the estimate has no error at all.
    """
    from landfall.plans.staging import SALES_LANDING

    records = Lake(spark, root).landing(SALES_LANDING).filter(F.col("id").isNotNull())
    counts = records.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    total = records.count()
    return counts.filter(F.col("n") >= F.lit(min_share * total)).select(
        "id", F.col("n").cast("double").alias("records_est"),
        (F.col("n") / F.lit(float(max(total, 1)))).alias("share_est"))


# Reference SQL (DuckDB) for the dashboards; sums of integers are cast back to BIGINT.
_S = "order_id, id, createtime, product, quantity, unit_price, amount, payment, note, shop"
_DISTINCT = f"(SELECT DISTINCT {_S} FROM sales_history)"

SALES_DAILY_BY_SHOP_SQL = f"""
SELECT createtime, shop, count(*) AS n_sales, sum(amount) AS total_amount, count(DISTINCT id) AS buyers
FROM {_DISTINCT} GROUP BY createtime, shop"""

SALES_BY_GENDER_AGE_BAND_SQL = """
WITH m AS (SELECT s.amount, c.gender, c.age FROM sales_history s JOIN customer_history c ON s.id = c.id),
g AS (SELECT amount, upper(trim(gender)) AS g, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band FROM m)
SELECT CASE g WHEN 'FEMALE' THEN 'F' WHEN 'MALE' THEN 'M' ELSE g END AS gender_group, age_band,
       count(*) AS n_rows, sum(amount) AS total_amount
FROM g GROUP BY 1, 2"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
SELECT id, count(DISTINCT order_id) AS n_orders, count(*) AS n_rows, sum(amount) AS total_amount,
       min(createtime) AS first_date, max(createtime) AS last_date
FROM {_DISTINCT} WHERE id IS NOT NULL GROUP BY id"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, id) AS INTEGER) AS rank, id, total_amount
FROM (SELECT id, CAST(sum(CAST(amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_amount
      FROM {_DISTINCT} WHERE id IS NOT NULL GROUP BY id)
WHERE total_amount IS NOT NULL ORDER BY total_amount DESC, id LIMIT 10"""

REPEAT_BUYERS_SQL = """
SELECT id, count(DISTINCT createtime) AS n_days, min(createtime) AS first_date, max(createtime) AS last_date
FROM sales_history WHERE id IS NOT NULL AND createtime IS NOT NULL
GROUP BY id HAVING count(DISTINCT createtime) >= 2"""

FIRST_PURCHASE_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT id, CAST(date_trunc('month', createtime) AS DATE) AS activity_month
           FROM sales_history WHERE id IS NOT NULL AND createtime IS NOT NULL),
c AS (SELECT id, min(activity_month) AS cohort_month FROM a GROUP BY id)
SELECT cohort_month, activity_month, count(*) AS buyers FROM a JOIN c USING (id) GROUP BY 1, 2"""

PREVIEW_LATEST_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY createtime DESC NULLS LAST, order_id DESC NULLS LAST,
         id ASC NULLS FIRST, product ASC NULLS FIRST, quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST,
         amount ASC NULLS FIRST, payment ASC NULLS FIRST, note ASC NULLS FIRST, shop ASC NULLS FIRST)
       AS INTEGER) AS pos, {_S}
FROM sales_history
ORDER BY pos LIMIT 20"""

_DAY_AMOUNTS = f"""(SELECT shop, createtime, coalesce(sum(amount), 0.0) AS day_amount
  FROM {_DISTINCT} WHERE createtime IS NOT NULL GROUP BY shop, createtime)"""

SHOP_RUNNING_TOTALS_SQL = f"""
SELECT shop, createtime, day_amount,
       sum(day_amount) OVER (PARTITION BY shop ORDER BY createtime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_amount
FROM {_DAY_AMOUNTS}"""

SHOP_DAY_OVER_DAY_SQL = f"""
SELECT d.shop, d.createtime, d.day_amount, p.day_amount AS prev_amount, d.day_amount - p.day_amount AS change
FROM {_DAY_AMOUNTS} d LEFT JOIN {_DAY_AMOUNTS} p
  ON d.shop = p.shop AND p.createtime = d.createtime - INTERVAL 1 DAY"""

PRODUCT_SALES_BY_SHOP_SQL = f"""
SELECT shop, product, n_sales, units, total_amount,
       CAST(row_number() OVER (PARTITION BY shop ORDER BY total_amount DESC, product ASC NULLS LAST) AS INTEGER)
         AS rank_in_shop
FROM (SELECT shop, product, count(*) AS n_sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
             coalesce(CAST(sum(CAST(amount AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_amount
      FROM {_DISTINCT} GROUP BY shop, product)"""

PAYMENT_MIX_BY_SHOP_SQL = f"""
SELECT shop, payment, n_sales, n_sales / sum(n_sales) OVER (PARTITION BY shop) AS share
FROM (SELECT shop, payment, count(*) AS n_sales FROM {_DISTINCT} GROUP BY shop, payment)"""

APPROX_HEAVY_HITTER_CUSTOMERS_SQL = """
WITH c AS (SELECT id, count(*) AS n FROM sales_landing WHERE id IS NOT NULL GROUP BY id)
SELECT id, CAST(n AS DOUBLE) AS records_est,
       n / (SELECT count(*) FROM sales_landing WHERE id IS NOT NULL) AS share_est
FROM c WHERE n >= 0.01 * (SELECT count(*) FROM sales_landing WHERE id IS NOT NULL)"""


def monthly_sales_by_shop(spark, root: str) -> DataFrame:
    """Per calendar month and shop: sales, amount, buyers, and the change against the previous month.

    Counts distinct stored rows (repeated loads count once); rows without a
    sale date are left out.  The previous month is found by an equi-join on
    (shop, month), so a shop without sales in the month before gets NULL.
    """
    sales = distinct_sales(Lake(spark, root)).filter(F.col("createtime").isNotNull())
    monthly = sales.groupBy(F.trunc("createtime", "month").alias("month"), "shop").agg(
        F.count(F.lit(1)).cast("long").alias("n_sales"),
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.countDistinct("id").cast("long").alias("buyers"))
    previous = monthly.select(F.add_months("month", 1).alias("month"), "shop",
                              F.col("total_amount").alias("prev_amount"))
    joined = monthly.join(previous, ["month", "shop"], "left")
    return joined.select("month", "shop", "n_sales", "total_amount", "buyers", "prev_amount",
                         (F.col("total_amount") - F.col("prev_amount")).alias("change"))


def sales_by_city(spark, root: str) -> DataFrame:
    """Stored sales per buyer city, taking each buyer's current (latest delivered) record.

    The city is compared trimmed and case-folded; sales whose buyer has no
    current record are absent.  Each sale counts once (one current record per id).
    """
    lake = Lake(spark, root)
    current = latest_records(lake).select("id", city_key("city").alias("city"))
    return sales_per_id(lake).join(current, "id").groupBy("city").agg(
        F.sum("n_sales").alias("n_sales"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("total_amount"),
        F.count(F.lit(1)).alias("buyers"))


MONTHLY_SALES_BY_SHOP_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', createtime) AS DATE) AS month, shop, count(*) AS n_sales,
                  coalesce(CAST(sum(CAST(amount AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_amount,
                  count(DISTINCT id) AS buyers
           FROM {_DISTINCT} WHERE createtime IS NOT NULL GROUP BY 1, 2)
SELECT m.month, m.shop, m.n_sales, m.total_amount, m.buyers, p.total_amount AS prev_amount,
       m.total_amount - p.total_amount AS change
FROM m LEFT JOIN m p ON p.shop = m.shop AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = m.month"""

SALES_BY_CITY_SQL = """
WITH c AS (SELECT id, lower(trim(city)) AS city FROM customer_landing WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY drop_date DESC, file_path DESC, record_no DESC) = 1)
SELECT c.city, count(*) AS n_sales, coalesce(CAST(sum(CAST(s.amount AS DECIMAL(38, 10))) AS DOUBLE), 0.0) AS total_amount,
       count(DISTINCT s.id) AS buyers
FROM sales_history s JOIN c ON s.id = c.id GROUP BY c.city"""
