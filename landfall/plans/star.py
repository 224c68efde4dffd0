"""A dashboard model: a versioned customer dimension and a sales fact that names the version valid at the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.joins import skew_safe_join
from landfall.operators.rows import distinct_rows
from landfall.plans.customers import CUSTOMER_VERSIONS_TIMELINE_SQL, VERSION_COLUMNS, version_timeline
from landfall.plans.staging import CUSTOMER_COLUMNS, CUSTOMER_HISTORY, CUSTOMER_LANDING, SALES_COLUMNS, SALES_HISTORY
from landfall.sources.scratch import materialize
from landfall.sources.tables import Lake

DIMENSION, FACT = "customer_dimension", "sales_fact"


def customer_dimension(lake: Lake) -> DataFrame:
    """Every dated version of the delivered customers, and one undated version 0 of those known from the history only."""
    dated = materialize(version_timeline(lake.landing(CUSTOMER_LANDING)))
    known = lake.table(CUSTOMER_HISTORY).where("id IS NOT NULL").join(dated.select("id").distinct(), "id", "left_anti")
    attributes = [c for c in CUSTOMER_COLUMNS if c != "id"]
    one = known.groupBy("id").agg(F.min(F.struct(*attributes)).alias("one")).select("id", "one.*")
    undated = one.withColumns({"valid_from": F.lit(None).cast("date"), "valid_to": F.lit(None).cast("date"),
                               "version_no": F.lit(0)})
    return dated.select(*VERSION_COLUMNS).unionByName(undated.select(*VERSION_COLUMNS))


def versions_on(dates: DataFrame, versions: DataFrame) -> DataFrame:
    """``id, on, version_no``: the last version of each ``id`` that began up to the day ``on``.

    Before an id's first version the first one counts, without a day the last one.
    ``dates`` has distinct pairs, so even an id with a large part of all sales has
    no more rows here than days and versions.
    """
    no_day = F.to_date(F.lit("9999-12-31"))
    began = versions.select("id", F.coalesce("valid_from", F.to_date(F.lit("0001-01-01"))).alias("day"), "version_no",
                            F.lit(None).cast("date").alias("on"), F.lit(False).alias("asked"))
    asked = dates.select("id", F.coalesce("on", no_day).alias("day"), F.lit(None).cast("int").alias("version_no"), "on",
                         F.lit(True).alias("asked"))
    of_id = Window.partitionBy("id")
    so_far = of_id.orderBy("day", "asked", "version_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = F.coalesce(F.last("version_no", ignorenulls=True).over(so_far), F.min("version_no").over(of_id))
    return began.unionByName(asked).withColumn("found", found).where("asked").select("id", "on", F.col("found").alias("version_no"))


def publish_star_schema(spark, root: str, warehouse: str | None = None) -> DataFrame:
    """The sales fact: every distinct stored sale with the ``version_no`` of its buyer's record on the sale date.

    It is NULL only for sales without a known buyer.  On a writable lake the tables
    ``customer_dimension`` and ``sales_fact`` are replaced, the dimension first.
    """
    lake = Lake(spark, root, warehouse)
    versions = materialize(customer_dimension(lake))
    sales = materialize(distinct_rows(lake.table(SALES_HISTORY).select(*SALES_COLUMNS)))
    days = sales.where("id IS NOT NULL").select("id", F.col("createtime").alias("on")).distinct()
    buyer = lambda day: F.struct("id", F.col(day).alias("on")).alias("buyer")
    valid = versions_on(days, versions).select(buyer("on"), "version_no")
    keyed = sales.withColumn("buyer", F.when(F.col("id").isNotNull(), buyer("createtime")))
    fact = skew_safe_join(keyed, valid, "buyer", "left").select(*SALES_COLUMNS, "version_no")
    if not lake.writable:
        return fact
    lake.overwrite(DIMENSION, versions)
    lake.overwrite(FACT, fact)
    return lake.table(FACT)


_S = "order_id, id, createtime, product, quantity, unit_price, amount, payment, note, shop"

PUBLISH_STAR_SCHEMA_SQL = f"""
WITH v AS ({CUSTOMER_VERSIONS_TIMELINE_SQL}),
s AS (SELECT DISTINCT {_S} FROM sales_history)
SELECT s.*, CAST(CASE
    WHEN id IN (SELECT id FROM v) THEN coalesce(
      (SELECT max(version_no) FROM v WHERE v.id = s.id AND (s.createtime IS NULL OR v.valid_from <= s.createtime)), 1)
    WHEN id IN (SELECT id FROM customer_history WHERE id IS NOT NULL) THEN 0 END AS INTEGER) AS version_no
FROM s"""
