"""Questions about the sales that need more than one aggregate: moved figures and shared baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import skew_safe_join
from landfall.operators.rows import ROW, digest
from landfall.plans.staging import LENIENT_DATE_SQL, SALES_COLUMNS, SALES_HISTORY, SALES_LANDING, SHOP_LABEL_SQL, stage_sales
from landfall.sources.tables import Lake

MONEY = "decimal(28,10)"


def sales_figure_revisions(spark, root: str) -> DataFrame:
    """Per sale date, the drop dates on which its known sales changed, with the figures from then on.

    A sale is known from its first delivery until another content of the same order
    arrives; sales without an order number stay known.  Each known stretch adds at its
    beginning and takes away at its end, so no day's state is ever rebuilt: the only
    rows that are ordered by date are one per sale date and drop date.  Contents that
    were replaced on the day they came are never seen.  A record that is delivered
    again changes nothing.
    """
    place = ["drop_date", "file_path", "record_no"]
    staged = stage_sales(Lake(spark, root).landing(SALES_LANDING), keep=place)
    # Contents are told apart by their digests; of the sales themselves only what the figures need goes on.
    contents = staged.select("order_id", "createtime", "amount", digest(staged, SALES_COLUMNS).alias(ROW), *place)
    # Dealt out first: a task then sorts its share of the deliveries, not all that it read from a file.
    contents = contents.repartition("order_id", ROW)
    sales = contents.groupBy("order_id", "createtime", "amount", ROW).agg(F.min(F.struct(*place)).alias("first")).drop(ROW)
    # Sales without an order number may be very many: they need no order and stay out of the window.
    later = F.lead("first.drop_date").over(Window.partitionBy("order_id").orderBy("first"))
    known = sales.where("order_id IS NOT NULL").withColumn("until", later) \
        .unionByName(sales.where("order_id IS NULL").withColumn("until", F.lit(None).cast("date"))) \
        .select("createtime", "amount", F.col("first.drop_date").alias("since"), "until") \
        .where("until IS NULL OR until > since")

    events = F.array(F.struct(F.lit(1).alias("sign"), F.col("since").alias("drop_date")),
                     F.struct(F.lit(-1).alias("sign"), F.col("until").alias("drop_date")))
    changes = known.select("createtime", "amount", F.inline(events)).where("drop_date IS NOT NULL")
    moved = changes.groupBy("createtime", "drop_date").agg(
        F.count_if(F.col("sign") > 0).alias("added"), F.count_if(F.col("sign") < 0).alias("removed"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.col("sign") * F.col("amount").cast(MONEY)).alias("money"))
    so_far = Window.partitionBy("createtime").orderBy("drop_date")
    return moved.select(
        "createtime", "drop_date", "added", "removed",
        F.sum(F.col("added") - F.col("removed")).over(so_far).alias("n_sales"),
        F.when(F.sum("priced").over(so_far) > 0, F.sum("money").over(so_far).cast("double")).alias("total_amount"))


def products_bought_together(spark, root: str) -> DataFrame:
    """Pairs of products that the same customers bought, with their buyers and lift.

    Returns (negative quantities) are no purchases.  Every customer counts once for a
    product, however often they bought it, so the pairs of one customer are bounded by
    the catalogue; accounts with very many products are spread over several tasks.
    """
    sales = Lake(spark, root).table(SALES_HISTORY)
    bought = sales.where("id IS NOT NULL AND product IS NOT NULL AND coalesce(quantity, 0) >= 0") \
        .select("id", F.col("product").alias("product_a")).distinct()
    buyers = bought.groupBy("product_a").agg(F.count(F.lit(1)).alias("buyers_a"))
    everyone = bought.select("id").distinct().count()
    others = lambda df: df.withColumnsRenamed({"product_a": "product_b", "buyers_a": "buyers_b"})
    pairs = skew_safe_join(bought, others(bought), "id").where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("buyers"))
    lift = F.col("buyers") * F.lit(float(everyone)) / (F.col("buyers_a") * F.col("buyers_b"))
    return pairs.join(buyers, "product_a").join(others(buyers), "product_b") \
        .select("product_a", "product_b", "buyers", "buyers_a", "buyers_b", lift.alias("lift"))


# Reference SQL (DuckDB): rebuilds the known sales of every drop date and compares neighbouring dates.
SALES_FIGURE_REVISIONS_SQL = f"""
WITH staged AS (
  SELECT order_id, id, {LENIENT_DATE_SQL} AS createtime, product, quantity, unit_price, amount, payment, note,
         {SHOP_LABEL_SQL} AS shop, drop_date, file_path, record_no FROM sales_landing),
contents AS (
  SELECT row_number() OVER () AS content, order_id, createtime, amount, first FROM (
    SELECT order_id, id, createtime, product, quantity, unit_price, amount, payment, note, shop,
           min({{'d': drop_date, 'f': file_path, 'r': record_no}}) AS first FROM staged GROUP BY ALL)),
days AS (SELECT drop_date, lag(drop_date) OVER (ORDER BY drop_date) AS before
         FROM (SELECT DISTINCT drop_date FROM sales_landing)),
known AS (
  SELECT days.*, contents.* FROM days JOIN contents ON contents.first.d <= days.drop_date
  QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY drop_date, order_id ORDER BY first DESC) = 1),
changes AS (
  SELECT k.createtime, k.drop_date, 1 AS added, 0 AS removed
  FROM known k LEFT JOIN known o ON o.drop_date = k.before AND o.content = k.content WHERE o.content IS NULL
  UNION ALL
  SELECT o.createtime, days.drop_date, 0, 1
  FROM known o JOIN days ON o.drop_date = days.before
       LEFT JOIN known k ON k.drop_date = days.drop_date AND k.content = o.content WHERE k.content IS NULL),
moved AS (SELECT createtime, drop_date, sum(added)::BIGINT AS added, sum(removed)::BIGINT AS removed FROM changes GROUP BY ALL),
figures AS (SELECT createtime, drop_date, count(*) AS n, sum(amount) AS total FROM known GROUP BY ALL)
SELECT m.createtime, m.drop_date, added, removed, coalesce(n, 0) AS n_sales, total AS total_amount
FROM moved m LEFT JOIN figures f ON m.drop_date = f.drop_date AND m.createtime IS NOT DISTINCT FROM f.createtime"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT id, product FROM sales_history
                WHERE id IS NOT NULL AND product IS NOT NULL AND (quantity >= 0 OR quantity IS NULL)),
n AS (SELECT product, count(*) AS buyers FROM bought GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS buyers, any_value(x.buyers) AS buyers_a,
       any_value(y.buyers) AS buyers_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT id) FROM bought) / (any_value(x.buyers) * any_value(y.buyers)) AS lift
FROM bought a JOIN bought b ON a.id = b.id AND a.product < b.product
     JOIN n x ON x.product = a.product JOIN n y ON y.product = b.product
GROUP BY ALL"""
