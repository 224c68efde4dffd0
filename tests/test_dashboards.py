"""Reports by customer attributes on a few made-up sales and customers, with written-out answers."""

import datetime as dt
import os

import pytest

from landfall.plans import dashboards

SALES = "order_id long, id long, createtime date, product string, quantity int, unit_price double, amount double, " \
        "payment string, note string, shop string"
CUSTOMER = "id long, customername string, gender string, age int, email string, phone string, city string"


@pytest.fixture
def root(spark, scratch):
    day = dt.date(2024, 1, 2)
    sales = [(n, i, day, "tea", 1, 1.0, amount, "cash", None, "Shop1")
             for n, (i, amount) in enumerate([(1, 0.1), (1, 0.2), (1, None), (2, 5.0), (None, 7.0), (4, 9.0)])]
    spark.createDataFrame(sales, SALES).write.parquet(os.path.join(scratch, "sales_history.parquet"))
    # Customer 1 is stored in two versions, which both meet its sales.
    known = [(1, "Ann", "F", 39, None, None, "York"), (1, "Ann", "female", 40, None, None, "york "),
             (2, "Bo", None, None, None, None, "York"), (None, "No id", "M", 20, None, None, "York")]
    spark.createDataFrame(known, CUSTOMER).write.parquet(os.path.join(scratch, "customer_history.parquet"))
    spark.createDataFrame([("f", n, day, *row) for n, row in enumerate(known)],
                          "file_path string, record_no int, drop_date date, " + CUSTOMER) \
        .write.parquet(os.path.join(scratch, "customer_landing.parquet"))
    return scratch


def test_gender_and_age_count_every_version(spark, root):
    got = {tuple(r) for r in dashboards.sales_by_gender_age_band(spark, root).collect()}
    assert got == {("F", 30, 3, 0.3), ("F", 40, 3, 0.3), (None, None, 1, 5.0)}


def test_city_counts_every_sale_once(spark, root):
    assert [tuple(r) for r in dashboards.sales_by_city(spark, root).collect()] == [("york", 4, 5.3, 2)]
