"""landfall: incremental loading of daily CSV drops into warehouse tables on Spark.

The library stages a day's sales and customer files, removes copies inside the
batch and rows already stored, appends the rest to append-only history tables
and publishes a sales-customer reporting table.  Around that load it offers the
audits, repairs, drop-file checks and dashboard reports a data team needs to
run it.  Every step is a DataFrame plan; nothing is collected to the driver.

Packages:
    functions  column expressions (date parsing, shop recode, matching keys)
    operators  DataFrame -> DataFrame building blocks (row identity, new rows,
               audits, skew-safe joins, latest record, components, sketches)
    sources    table locations, CSV readers and writers, safe appends/replaces
    plans      the jobs: staging, loads, mart, history repair, drop checks,
               customer dimension and dashboards
    streaming  Structured Streaming versions of the loads and totals
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
