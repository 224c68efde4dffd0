"""Delivery-log checks on made-up deliveries."""

import datetime as dt
import os

from landfall.plans import drops

D = dt.date
T = dt.datetime
SALES = "order_id,id,shop,createtime,product,quantity,unit_price,amount,payment,note"
CUST = "id,customername,gender,age,email,phone,city"
# Made-up delivery log for the test, timestamps in UTC.
LOG = [
    ("a/2024-01-01/data_sales_1.csv", "sales", D(2024, 1, 1), SALES, T(2024, 1, 1, 23, 59, 59)),
    ("a/2024-01-01/customer_infomation_1.csv", "customers", D(2024, 1, 1), "﻿" + CUST, T(2024, 1, 2, 0, 0, 1)),
    ("a/2024-01-02/data_sales_2.csv", "sales", D(2024, 1, 2), None, T(2024, 1, 2, 1, 0, 0)),
    ("a/2024-01-02/data_sales_2.csv", "sales", D(2024, 1, 2), SALES, T(2024, 1, 5, 8, 0, 0)),
]


def _root(spark, folder):
    spark.createDataFrame(LOG, "file_path string, dataset string, drop_date date, header string, "
                               "delivered_at timestamp").write.parquet(os.path.join(folder, "drop_files.parquet"))
    return folder


def test_header_and_lateness(spark, scratch):
    root = _root(spark, scratch)
    issues = {(r.file_path, r.issue) for r in drops.header_mismatch_files(spark, root).collect()}
    assert issues == {("a/2024-01-01/customer_infomation_1.csv", "header_mismatch"),
                      ("a/2024-01-02/data_sales_2.csv", "empty_file")}
    late = {(r.file_path, r.days_late) for r in drops.late_drop_files(spark, root).collect()}
    assert late == {("a/2024-01-01/customer_infomation_1.csv", 1), ("a/2024-01-02/data_sales_2.csv", 3)}


def test_redelivery_and_coverage(spark, scratch):
    root = _root(spark, scratch)
    again = drops.redelivered_drop_files(spark, root).collect()
    assert [(r.file_path, r.deliveries, r.empty_deliveries) for r in again] == [
        ("a/2024-01-02/data_sales_2.csv", 2, 1)]
    coverage = {(r.feed, r.drop_date): (r.has_sales, r.has_customers, r.ready)
                for r in drops.drop_coverage_by_day(spark, root).collect()}
    assert coverage == {("a", D(2024, 1, 1)): (True, True, True), ("a", D(2024, 1, 2)): (True, False, False)}
