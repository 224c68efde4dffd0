"""Streaming loads and totals across restarts, re-deliveries and late rows."""

import datetime as dt
import os
import shutil
from collections import Counter

from landfall.streaming import drops as streaming

D = dt.date

# Made-up sales records for the test: (file_path, record_no, drop_date, order_id, id, shop,
# createtime, product, quantity, unit_price, amount, payment, note).
DAY1 = [
    ("f/2024-01-01/data_sales_1.csv", 1, D(2024, 1, 1), 1, 7, "AAA", "01/01/2024", "tea", 1, 2.0, 2.0, "cash", None),
    ("f/2024-01-01/data_sales_1.csv", 2, D(2024, 1, 1), 1, 7, "AAA", "01/01/2024", "tea", 1, 2.0, 2.0, "cash", None),
    ("f/2024-01-01/data_sales_1.csv", 3, D(2024, 1, 1), 2, None, "aaa", "1/1/2024", "mug", 2, 3.5, 7.0, None, "x"),
]
DAY2 = [
    # A late sale of day 1 and a restatement of order 1 already delivered.
    ("f/2024-01-02/data_sales_2.csv", 1, D(2024, 1, 2), 3, 8, "BBB", "31/12/2023", "pen", 1, 1.0, 1.0, "qr", None),
    ("f/2024-01-02/data_sales_2.csv", 2, D(2024, 1, 2), 1, 7, "AAA", " 01/01/2024", "tea", 1, 2.0, 2.0, "cash", None),
]
DAY3 = [
    ("f/2024-01-03/data_sales_3.csv", 1, D(2024, 1, 3), 4, 9, "CCC", "03/01/2024 10:30", "cup", 1, 4.0, None, "card", None),
]
HISTORY = [(1, 7, D(2024, 1, 1), "tea", 1, 2.0, 2.0, "cash", None, "Shop1")]


def _write(spark, rows, folder, name):
    schema = streaming.SALES_LANDING_SCHEMA
    tmp = f"{folder}/_tmp_{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    shutil.copy(f"{tmp}/{part}", f"{folder}/{name}.parquet")


def _history(spark, warehouse):
    return Counter(map(tuple, spark.read.parquet(f"{warehouse}/sales_history.parquet").collect()))


def test_history_stream_survives_restart_and_redelivery(spark, scratch):
    source, warehouse, checkpoint = f"{scratch}/in", f"{scratch}/wh", f"{scratch}/ckpt"
    os.makedirs(source)
    spark.createDataFrame(HISTORY, "order_id bigint, id bigint, createtime date, product string, quantity int, "
                          "unit_price double, amount double, payment string, note string, shop string") \
        .write.parquet(f"{warehouse}/sales_history.parquet")
    _write(spark, DAY1, source, "day1")
    _write(spark, DAY2, source, "day2")
    streaming.stream_sales_drops_to_history(spark, source, warehouse, checkpoint).awaitTermination()
    after_first = _history(spark, warehouse)
    # Stored row 1 is recognised; the two texts of order 1 parse to the same date.
    assert sum(after_first.values()) == 3
    # A stop, then a new file and a re-delivered copy of day 1 land.
    _write(spark, DAY3, source, "day3")
    _write(spark, DAY1, source, "day1_again")
    streaming.stream_sales_drops_to_history(spark, source, warehouse, checkpoint).awaitTermination()
    final = _history(spark, warehouse)
    assert sum(final.values()) == 4
    assert (4, 9, D(2024, 1, 3), "cup", 1, 4.0, None, "card", None, "Shop3") in final
    # Running again with nothing new changes nothing.
    streaming.stream_sales_drops_to_history(spark, source, warehouse, checkpoint).awaitTermination()
    assert _history(spark, warehouse) == final


def test_totals_stream_counts_each_row_once_across_restarts(spark, scratch):
    source, warehouse, checkpoint = f"{scratch}/in", f"{scratch}/wh", f"{scratch}/ckpt"
    os.makedirs(source)
    _write(spark, DAY1, source, "day1")
    streaming.stream_shop_daily_totals(spark, source, warehouse, checkpoint).awaitTermination()
    _write(spark, DAY2, source, "day2")
    _write(spark, DAY3, source, "day3")
    streaming.stream_shop_daily_totals(spark, source, warehouse, checkpoint).awaitTermination()
    got = {(r.createtime, r.shop): (r.n_sales, r.total_amount)
           for r in spark.read.parquet(f"{warehouse}/{streaming.TOTALS}.parquet").collect()}
    assert got == {
        (D(2024, 1, 1), "Shop1"): (1, 2.0),
        (D(2024, 1, 1), "Old"): (1, 7.0),
        (D(2023, 12, 31), "Shop2"): (1, 1.0),
        (D(2024, 1, 3), "Shop3"): (1, None),
    }
