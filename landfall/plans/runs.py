"""Loads that keep a log: what each run staged, found distinct and appended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.rows import ROW, digest
from landfall.plans.loading import CUSTOMERS, SALES, new_rows_by_first_day, records_in_range
from landfall.sources.scratch import materialize
from landfall.sources.tables import Lake

RUNS = "load_runs"
RUN_COLUMNS = ["run_date", "dataset", "attempt", "rows_staged", "rows_distinct", "rows_appended"]


def load_and_log(spark, root: str, warehouse: str, from_date=None, to_date=None) -> DataFrame:
    """Load the sales and customer drops of a range of days (default: all) and return the runs' log entries.

    There is one entry for each day and dataset, with zeros where a day has no file of
    a dataset.  The counts are those of loading the days one by one in date order: a row
    counts as appended on the first day that brings it.  The entries are added to the
    table ``load_runs``, where ``attempt`` numbers the runs of a day; a day loaded
    again appends nothing.
    """
    lake = Lake(spark, root, warehouse)
    some_days = from_date is not None or to_date is not None
    counts = []
    for dataset in (SALES, CUSTOMERS):
        staged = dataset.stage(records_in_range(lake, dataset, from_date, to_date), keep=["drop_date"])
        if some_days:  # the landing table is searched for them once
            staged = materialize(staged)
        new = new_rows_by_first_day(lake, dataset, from_date, to_date, staged if some_days else None)
        columns = [c for c in staged.columns if c != "drop_date"]
        copies = staged.select("drop_date", digest(staged, columns).alias(ROW)).groupBy("drop_date", ROW).agg(F.count(F.lit(1)).alias("n"))
        by_day = copies.groupBy("drop_date").agg(F.sum("n").alias("staged"), F.count(F.lit(1)).alias("distinct"))
        appended = new.groupBy(F.col("first_day").alias("drop_date")).agg(F.count(F.lit(1)).alias("appended"))
        counts.append(materialize(by_day.join(appended, "drop_date", "left").withColumn("dataset", F.lit(dataset.name))))
        if not new.isEmpty():
            lake.append(dataset.history, new.drop("first_day"))
    found = counts[0].unionByName(counts[1])
    names = F.explode(F.array(F.lit(SALES.name), F.lit(CUSTOMERS.name))).alias("dataset")
    runs = found.select("drop_date").distinct().select("drop_date", names).join(found, ["drop_date", "dataset"], "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(f"rows_{name}")
    runs = runs.select(F.col("drop_date").alias("run_date"), "dataset", *map(number, ("staged", "distinct", "appended")))
    log = lake.table(RUNS, like=runs.withColumn("attempt", F.lit(0)))
    earlier = log.groupBy("run_date", "dataset").agg(F.max("attempt").alias("before"))
    attempt = (F.coalesce("before", F.lit(0)) + 1).cast("int").alias("attempt")
    entries = materialize(runs.join(earlier, ["run_date", "dataset"], "left").select("*", attempt).select(*RUN_COLUMNS))
    lake.append(RUNS, entries)
    return entries
