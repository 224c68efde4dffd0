"""CSV drop files: dated paths, declared schemas, header checks and odd values."""

import datetime as dt
import os

from landfall.plans.staging import ingest_customer_files, ingest_sales_files

HEADER = "order_id,id,shop,createtime,product,quantity,unit_price,amount,payment,note"
# Made-up file contents for the test: NULL is an empty unquoted field, "" is empty text,
# and the note holds a comma, doubled quotes and a line break.
DAY5 = HEADER + '\n1,7,"AAA","05/08/2024","tea",1,2.0,2.0,"cash",\n' \
    '2,,"DDD"," 5/8/2024","mug",,3.5,,"","said ""hi"",\nbye"\n'
DAY6 = HEADER + '\n3,8,"BBB","06/08/2024","pen",2,1.0,2.0,"qr",\n'
SWAPPED = "id,order_id,shop,createtime,product,quantity,unit_price,amount,payment,note\n9,4,\"CCC\",\"05/08/2024\",\"cup\",1,4.0,4.0,\"card\",\n"


def _put(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def _files(root):
    _put(root, "feedA/2024-08-05/data_sales_5.csv", DAY5)
    _put(root, "feedB/2024-08-05/data_sales_5.csv", SWAPPED)
    _put(root, "feedA/2024-08-06/data_sales_6.csv", DAY6)
    _put(root, "feedA/2024-08-05/customer_infomation_5.csv",
         "id,customername,gender,age,email,phone,city\n7,\" Ann  Lee \",\"F\",30,,\"555-0102\",\"Rika\"\n")


def test_swapped_header_fails_the_read(spark, scratch):
    _files(scratch)
    try:
        ingest_sales_files(spark, scratch, "2024-08-05").collect()
    except Exception as err:
        assert "header" in str(err).lower() or "schema" in str(err).lower()
    else:
        raise AssertionError("a file whose header does not match the schema must not be read")


def test_ingest_reads_only_the_run_date(spark, scratch):
    _files(scratch)
    # feedB's file of that day has its first two columns swapped; the declared schema
    # refuses to read it rather than swapping values.
    os.remove(os.path.join(scratch, "feedB/2024-08-05/data_sales_5.csv"))
    staged = ingest_sales_files(spark, scratch, "2024-08-05")
    assert staged.columns[-1] == "shop"
    got = sorted((r.order_id, r.shop, r.createtime) for r in staged.collect())
    assert got == [(1, "Shop1", "05/08/2024"), (2, "Old", " 5/8/2024")]
    assert ingest_sales_files(spark, scratch, "2024-08-07").count() == 0
    customers = ingest_customer_files(spark, scratch, "2024-08-05").collect()
    assert [(c.id, c.customername, c.email) for c in customers] == [(7, " Ann  Lee ", None)]
