"""Changes to stored sales: corrected orders take the place of old ones, wrong deliveries are taken back.

Both jobs return the sales history as it is afterwards.  On a writable lake they
store it; of a history partitioned by sale date only the changed dates are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.newrows import rows_not_in, without_rows
from landfall.operators.rows import ROW, cast_like, pack, unpack
from landfall.plans.loading import SALES, publish
from landfall.plans.staging import SALES_COLUMNS, SALES_HISTORY, SALES_LANDING, STAGED_SALES_SQL, as_date, stage_sales
from landfall.sources.scratch import materialize
from landfall.sources.tables import Lake

DELIVERY = ["drop_date", "file_path", "record_no"]


def latest_deliveries(records: DataFrame) -> DataFrame:
    """Packed staged rows that count: of each order the one first delivered last, and every row without order number.

    A row sent again keeps its first delivery, so it does not undo a later correction.
    """
    delivery = F.struct(*DELIVERY)
    first = pack(records, SALES_COLUMNS, keep=DELIVERY).groupBy(ROW).agg(F.min(delivery).alias("first"))
    order = F.col(f"{ROW}.order_id")
    numbered = first.where(order.isNotNull()).groupBy(order.alias("order_id")).agg(F.max_by(ROW, "first").alias(ROW))
    return numbered.select("order_id", ROW).unionByName(first.where(order.isNull()).select(order.alias("order_id"), ROW))


def apply_sales_corrections(spark, root: str, warehouse: str | None = None) -> DataFrame:
    """The sales history with one row for every delivered order: its latest correction.

    Stored rows of delivered orders give way to it.  Stored orders that no drop has,
    and rows without order number, stay, once each.  Running the job again changes nothing.
    """
    lake = Lake(spark, root, warehouse)
    staged = stage_sales(lake.landing(SALES_LANDING), keep=DELIVERY)
    history = lake.table(SALES_HISTORY, like=staged.drop(*DELIVERY)).select(*SALES_COLUMNS)
    latest = materialize(latest_deliveries(cast_like(staged, history, keep=DELIVERY)))
    order = F.col(f"{ROW}.order_id").alias("order_id")
    stored = pack(history).select(order, ROW)
    # Rows without order number all have one join key; they are kept apart from the join.
    others = stored.where("order_id IS NOT NULL").join(latest.select("order_id"), "order_id", "left_anti").distinct()
    unnumbered = stored.unionByName(latest).where("order_id IS NULL").distinct()
    rows = others.unionByName(unnumbered).unionByName(latest.where("order_id IS NOT NULL"))
    result = unpack(rows, history.schema)
    if not lake.writable:
        return result
    lake.update(SALES_HISTORY, result)
    return lake.table(SALES_HISTORY).select(*SALES_COLUMNS)


def withdraw_sales_drop(spark, root: str, run_date=None, warehouse: str | None = None) -> DataFrame:
    """The sales history without what only ``run_date``'s files brought (default: the earliest drop date).

    All copies of such a row go.  Rows that another day delivered too stay, as do
    rows that no drop has.  On a writable lake the mart is rebuilt as well.  Loading
    the day again brings each removed row back once.
    """
    lake = Lake(spark, root, warehouse)
    landed = lake.landing(SALES_LANDING)
    day = as_date(run_date) if run_date is not None else landed.agg(F.min("drop_date")).first()[0]
    history = lake.table(SALES_HISTORY, like=stage_sales(landed)).select(*SALES_COLUMNS)
    of_day, others = (cast_like(stage_sales(landed.where(which)), history)
                      for which in (F.col("drop_date") == F.lit(day), F.col("drop_date") != F.lit(day)))
    gone = rows_not_in(of_day, others, prune_on=SALES.date_column)
    result = without_rows(history, gone, prune_on=SALES.date_column)
    if not lake.writable:
        return result
    lake.update(SALES_HISTORY, result)
    publish(lake)
    return lake.table(SALES_HISTORY).select(*SALES_COLUMNS)


_S = "order_id, id, createtime, product, quantity, unit_price, amount, payment, note, shop"

APPLY_SALES_CORRECTIONS_SQL = f"""
WITH f AS (SELECT {_S}, min((drop_date, file_path, record_no)) AS first
           FROM ({STAGED_SALES_SQL.replace("file_path", "file_path, record_no")}) GROUP BY ALL),
latest AS (SELECT {_S} FROM f WHERE order_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY first DESC) = 1)
SELECT * FROM latest
UNION ALL (SELECT DISTINCT {_S} FROM sales_history WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM latest))
UNION ALL (SELECT {_S} FROM sales_history WHERE order_id IS NULL UNION SELECT {_S} FROM f WHERE order_id IS NULL)"""

WITHDRAW_SALES_DROP_SQL = f"""
WITH s AS (SELECT {_S}, drop_date = (SELECT min(drop_date) FROM sales_landing) AS own FROM ({STAGED_SALES_SQL})),
gone AS (SELECT {_S} FROM s WHERE own EXCEPT SELECT {_S} FROM s WHERE NOT own)
SELECT {_S} FROM sales_history EXCEPT ALL (
  SELECT h.* FROM (SELECT {_S} FROM sales_history) h SEMI JOIN gone g ON {" AND ".join(
      f"h.{c} IS NOT DISTINCT FROM g.{c}" for c in _S.split(", "))})"""
