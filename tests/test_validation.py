"""Record validation on made-up records: every applying reason, copies listed separately."""

import datetime as dt
import os

from landfall.plans import quality

D = dt.date
# Made-up landing records for the test.
SALES = [
    ("f/2024-01-01/data_sales_1.csv", 1, D(2024, 1, 1), 1, 7, "AAA", "01/01/2024", "tea", 1, 2.0, 2.0, "cash", None),
    ("f/2024-01-01/data_sales_1.csv", 2, D(2024, 1, 1), 2, None, "aaa", "31/02/2024", "mug", 1, 2.0, None, None, None),
    ("f/2024-01-01/data_sales_1.csv", 3, D(2024, 1, 1), 2, None, "aaa", "31/02/2024", "mug", 1, 2.0, None, None, None),
]
CUSTOMERS = [
    ("f/2024-01-01/customer_infomation_1.csv", 1, D(2024, 1, 1), 1, "Ann", "F", 30, None, None, "Rika"),
    ("f/2024-01-01/customer_infomation_1.csv", 2, D(2024, 1, 1), None, " \t ", "M", 150, None, None, "Elka"),
    ("f/2024-01-01/customer_infomation_1.csv", 3, D(2024, 1, 1), 3, None, None, None, None, None, None),
]


def _root(spark, folder):
    spark.createDataFrame(SALES, "file_path string, record_no int, drop_date date, order_id bigint, id bigint, "
                          "shop string, createtime string, product string, quantity int, unit_price double, "
                          "amount double, payment string, note string") \
        .write.parquet(os.path.join(folder, "sales_landing.parquet"))
    spark.createDataFrame(CUSTOMERS, "file_path string, record_no int, drop_date date, id bigint, "
                          "customername string, gender string, age int, email string, phone string, city string") \
        .write.parquet(os.path.join(folder, "customer_landing.parquet"))
    return folder


def test_every_reason_is_listed(spark, scratch):
    root = _root(spark, scratch)
    sales = {(r.record_no, r.reason) for r in quality.validate_sales_drop(spark, root).collect()}
    assert sales == {(n, reason) for n in (2, 3)
                     for reason in ("missing_customer", "bad_date", "unknown_shop", "missing_amount")}
    people = {(r.record_no, r.reason) for r in quality.validate_customer_drop(spark, root).collect()}
    assert people == {(2, "missing_id"), (2, "missing_name"), (2, "bad_age"), (3, "missing_name"), (3, "bad_age")}
