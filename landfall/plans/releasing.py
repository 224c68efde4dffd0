"""A day's load that readers see as a whole or not at all."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.loading import CUSTOMERS, SALES, append_new_rows, publish
from landfall.plans.staging import CUSTOMER_LANDING, MART, SALES_LANDING, as_date
from landfall.sources.releases import ReleasedLake


def newest_drop_date(lake: ReleasedLake):
    """The newest drop date of sales and customers; None without any."""
    dates = [lake.landing(name).agg(F.max("drop_date")).first()[0] for name in (SALES_LANDING, CUSTOMER_LANDING)]
    return max((d for d in dates if d is not None), default=None)


def load_steps(lake: ReleasedLake, run_date=None) -> Iterator[str]:
    """Load a day step by step; each step's name comes when it is done.

    New sales and new customers are appended and the mart is rebuilt over both
    histories.  Readers see nothing of it before the last step, ``publish``.  A load
    that stopped is run again with a new lake and starts from the last release, so
    no row is appended twice.
    """
    day = newest_drop_date(lake) if run_date is None else as_date(run_date)
    append_new_rows(lake, SALES, day)
    yield "sales"
    append_new_rows(lake, CUSTOMERS, day)
    yield "customers"
    publish(lake)
    yield "mart"
    lake.release()
    yield "publish"


def load_and_release(spark, root: str, warehouse: str, run_date=None) -> DataFrame:
    """Load a day into a released warehouse as one change and return the new mart."""
    lake = ReleasedLake(spark, root, warehouse)
    for _ in load_steps(lake, run_date):
        pass
    return lake.table(MART)
