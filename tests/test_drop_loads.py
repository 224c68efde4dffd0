"""Loads of CSV drops with good, reordered and broken headers.  All file contents are made up."""

import os

import pytest
from pyspark.sql import functions as F

from landfall.plans.dropfiles import SET_ASIDE, load_csv_drops, recover_set_aside_files
from landfall.plans.staging import CUSTOMER_HISTORY, MART, SALES_HISTORY

GOOD = "order_id,id,shop,createtime,product,quantity,unit_price,amount,payment,note\n"
CUSTOMERS = "id,customername,gender,age,email,phone,city\n"


def _put(root, path, text):
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def _drops(root):
    _put(root, "a/2024-05-01/data_sales_1.csv", GOOD + '1,7,"AAA","01/05/2024","tea",1,2.0,2.0,"cash",\n'
         '2,8,"BBB","1/5/2024","mug, ""blue""",,3.5,3.5,"","two\nlines"\n1,7,"AAA","01/05/2024","tea",1,2.0,2.0,"cash",\n')
    _put(root, "a/2024-05-01/customer_infomation_1.csv", CUSTOMERS + '7,"Ann","F",30,,"555-0102","Rika"\n')
    _put(root, "b/2024-05-02/data_sales_2.csv", GOOD + '3,7,"CCC","02/05/2024","pen",-1,1.0,-1.0,"qr",\n')
    _put(root, "b/2024-05-02/customer_infomation_2.csv", CUSTOMERS + '8,"Bo","M",41,"bo@x.org",,"Rika"\n')
    _put(root, "c/2024-05-02/data_sales_2.csv", "\ufeffID,order_id," + GOOD.split(",", 2)[2] + '7,4,"AAA","02/05/2024","cup",1,4.0,4.0,"card",\n')
    _put(root, "d/2024-05-02/data_sales_2.csv", "order,customer\n9,9\n")
    _put(root, "e/2024-05-02/data_sales_2.csv", "")
    _put(root, "e/2024-05-03/data_sales_3.csv", GOOD)


def _rows(spark, warehouse, table):
    return sorted(map(tuple, spark.read.parquet(f"{warehouse}/{table}.parquet").collect()), key=repr)


def test_two_days_reach_the_histories_and_the_mart(spark, scratch):
    root, warehouse = f"{scratch}/drops", f"{scratch}/warehouse"
    _drops(root)
    mart = load_csv_drops(spark, root, warehouse)
    assert sorted((r.order_id, r.shop, str(r.createtime), r.product, r.payment, r.note, r.customername) for r in mart.collect()) == [
        (1, "Shop1", "2024-05-01", "tea", "cash", None, "Ann"), (2, "Shop2", "2024-05-01", 'mug, "blue"', "", "two\nlines", "Bo"),
        (3, "Shop3", "2024-05-02", "pen", "qr", None, "Ann")]
    aside = _rows(spark, warehouse, SET_ASIDE)
    assert [(r[1][0], r[2][:4]) for r in aside] == [("c", "\ufeffID,"), ("d", "orde")]
    before = {t: _rows(spark, warehouse, t) for t in (SALES_HISTORY, CUSTOMER_HISTORY, MART, SET_ASIDE)}
    load_csv_drops(spark, root, warehouse)
    assert before == {t: _rows(spark, warehouse, t) for t in before}

    added = recover_set_aside_files(spark, root, warehouse).collect()
    assert [(r.order_id, r.id, r.product, r.shop) for r in added] == [(4, 7, "cup", "Shop1")]
    assert [r[1][0] for r in _rows(spark, warehouse, SET_ASIDE)] == ["d"]
    assert recover_set_aside_files(spark, root, warehouse).count() == 0


def test_days_load_in_any_order(spark, scratch):
    _drops(f"{scratch}/drops")
    for name, days in (("up", ("2024-05-01", "2024-05-02")), ("down", ("2024-05-02", "2024-05-01"))):
        for day in days:
            load_csv_drops(spark, f"{scratch}/drops", f"{scratch}/{name}", from_date=day, to_date=day)
    assert _rows(spark, f"{scratch}/up", MART) == _rows(spark, f"{scratch}/down", MART)
    assert len(_rows(spark, f"{scratch}/up", MART)) == 3


def test_no_files_give_no_rows(spark, scratch):
    os.makedirs(f"{scratch}/drops")
    assert load_csv_drops(spark, f"{scratch}/drops", f"{scratch}/warehouse").count() == 0
