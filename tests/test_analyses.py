"""Moved figures and shared baskets on a few made-up sales, with written-out answers."""

import datetime as dt
import os

from landfall.plans import analyses

ROW = "order_id long, id long, shop string, createtime string, product string, quantity int, unit_price double, " \
      "amount double, payment string, note string"


def test_figures_move_with_late_sales_and_corrections(spark, scratch):
    day = lambda n: dt.date(2024, 1, n)
    record = lambda drop, no, order, sold, amount: ("f", no, day(drop), order, 1, "AAA", sold, "tea", 1, 1.0, amount, "cash", None)
    rows = [record(2, 1, 10, "1/1/2024", 5.0), record(2, 2, 10, "1/1/2024", 6.0),  # corrected in the same drop
            record(2, 3, None, "1/1/2024", None),
            record(3, 1, 10, "1/1/2024", 6.0),  # sent again
            record(4, 1, 10, "2/1/2024", 6.0), record(4, 2, 11, "1/1/2024", 0.1)]  # moved to another day; late
    spark.createDataFrame(rows, "file_path string, record_no int, drop_date date, " + ROW) \
        .write.parquet(os.path.join(scratch, "sales_landing.parquet"))
    revisions = analyses.sales_figure_revisions(spark, scratch)
    # Deliveries are dealt out before a task sorts them.
    assert "REPARTITION_BY_COL" in revisions._jdf.queryExecution().executedPlan().toString()
    got = {tuple(r) for r in revisions.collect()}
    assert got == {(day(1), day(2), 2, 0, 2, 6.0), (day(1), day(4), 1, 1, 2, 0.1), (day(2), day(4), 1, 0, 1, 6.0)}


def test_products_of_the_same_buyers(spark, scratch):
    bought = [(1, "tea", 1), (1, "Tea", None), (1, "tea", 2), (2, "tea", 1), (2, "mug", -1), (3, "mug", 1), (None, "mug", 1), (3, None, 1)]
    spark.createDataFrame(bought, "id long, product string, quantity int") \
        .write.parquet(os.path.join(scratch, "sales_history.parquet"))
    assert [tuple(r) for r in analyses.products_bought_together(spark, scratch).collect()] == [("Tea", "tea", 1, 1, 2, 1.5)]
