"""Run one job from the command line (``python -m landfall`` or ``spark-submit``).

    python -m landfall daily_load --root s3a://bucket/retail --warehouse s3a://bucket/wh --run-date 2024-06-30
    python -m landfall sales_daily_by_shop --root s3a://bucket/wh --output s3a://bucket/reports/daily

The job's result is written as Parquet to ``--output`` (replacing it), or a
sample of it is printed.  The session comes from ``spark-submit`` or the
environment's defaults; nothing is configured here.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from landfall.plans import corrections, customers, dashboards, dropfiles, drops, exports, history, loading, mart, quality
from landfall.plans import reports, runs, staging, star

MODULES = [staging, loading, dropfiles, runs, corrections, mart, star, history, customers, drops, quality, dashboards, reports, exports]


def jobs() -> dict:
    """Every job function ``(spark, root, ...)`` of the plans, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="landfall", description="Run one landfall job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--root", required=True, help="folder holding the landing and warehouse tables")
    parser.add_argument("--warehouse", help="writable warehouse root; without it the job is read-only")
    parser.add_argument("--run-date", help="drop date to load, yyyy-MM-dd (default: the newest)")
    parser.add_argument("--from-date", help="first day of a backfill range")
    parser.add_argument("--to-date", help="last day of a backfill range")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing a sample")
    args = parser.parse_args(argv)

    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    options = {"warehouse": args.warehouse, "run_date": args.run_date,
               "from_date": args.from_date, "to_date": args.to_date}
    kwargs = {k: v for k, v in options.items() if v is not None and k in accepted}
    spark = SparkSession.builder.appName(f"landfall-{args.job}").getOrCreate()
    result = fn(spark, args.root, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
