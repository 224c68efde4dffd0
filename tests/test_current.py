"""The current record of a customer: newest drop date, then greatest file path, then highest record."""

import datetime as dt
import os

from landfall.plans import customers

D = dt.date
# Made-up customer records for the test.
ROWS = [
    ("a/2024-01-02/c.csv", 1, D(2024, 1, 2), 1, "Ann", "F", 30, None, None, "Old town"),
    ("b/2024-01-02/c.csv", 1, D(2024, 1, 2), 1, "Ann", "F", 31, None, None, "New town"),
    ("b/2024-01-02/c.csv", 2, D(2024, 1, 2), 1, "Ann", "F", 32, None, None, "Newest"),
    ("z/2024-01-01/c.csv", 9, D(2024, 1, 1), 1, "Ann", "F", 29, None, None, "Earlier"),
    ("a/2024-01-01/c.csv", 1, D(2024, 1, 1), None, "No id", None, None, None, None, None),
]


def test_latest_record_wins(spark, scratch):
    spark.createDataFrame(ROWS, "file_path string, record_no int, drop_date date, id bigint, customername string, "
                          "gender string, age int, email string, phone string, city string") \
        .write.parquet(os.path.join(scratch, "customer_landing.parquet"))
    got = [tuple(r) for r in customers.current_customers(spark, scratch).collect()]
    assert got == [(1, "Ann", "F", 32, None, None, "Newest", D(2024, 1, 2))]
