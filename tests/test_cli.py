"""The command-line runner finds every job and writes a job's result."""

from landfall.__main__ import jobs, main
from reference import data_dir


def test_finds_jobs():
    found = jobs()
    assert {"daily_load", "publish_mart", "backfill_drops", "sales_daily_by_shop"} <= set(found)


def test_writes_result(spark, scratch):
    out = f"{scratch}/report"
    main(["repeat_buyers", "--root", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).columns == ["id", "n_days", "first_date", "last_date"]
    main(["load_sales_increment", "--root", data_dir("sf0.001"), "--run-date", "2024-06-30",
          "--output", f"{scratch}/new"])
    assert spark.read.parquet(f"{scratch}/new").count() > 0
