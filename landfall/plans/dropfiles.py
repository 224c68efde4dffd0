"""Loads straight from the dated CSV drops: any range of days, whatever single files look like.

A file is set aside whole when its first line is not the dataset's expected header,
byte for byte: read by position, its values would land in the wrong columns.  The
warehouse table ``set_aside_files`` lists these files with their headers, until
:func:`recover_set_aside_files` can place their values by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.newrows import rows_not_in
from landfall.plans.loading import CUSTOMERS, SALES, Dataset, publish, unstored_rows
from landfall.plans.staging import SALES_COLUMNS, as_date
from landfall.sources.csvfiles import CUSTOMER_FILE_SCHEMA, CUSTOMER_STEM, SALES_FILE_SCHEMA, SALES_STEM
from landfall.sources.headers import delivered_headers, has_same_names, is_expected, read_by_header
from landfall.sources.scratch import materialize
from landfall.sources.tables import Lake

SET_ASIDE = "set_aside_files"
FILES = {SALES.name: (SALES_STEM, SALES_FILE_SCHEMA), CUSTOMERS.name: (CUSTOMER_STEM, CUSTOMER_FILE_SCHEMA)}


def _range(from_date, to_date) -> list:
    return [None if day is None else as_date(day) for day in (from_date, to_date)]


def _named(dataset: Dataset, files: DataFrame) -> DataFrame:
    return files.select(F.lit(dataset.name).alias("dataset"), "file_path", "header")


def _stored_headers(spark, root: str, stem: str, from_date, to_date) -> DataFrame:
    """Each file's header, read once and stored.

    The tasks that open the files find a few headers each.  These are gathered before they
    are written, so that the planner sees how small the table is and sends it to the
    records, in place of sorting all records by file.
    """
    return materialize(delivered_headers(spark, root, stem, from_date, to_date).hint("rebalance"))


def load_csv_drops(spark, root: str, warehouse: str, from_date=None, to_date=None) -> DataFrame:
    """Load every CSV drop of a range of days (default: all) and return the rebuilt mart.

    ``root`` holds ``<feed>/<yyyy-MM-dd>/`` folders with the sales and customer files.
    Each history receives the distinct rows of all good files that it lacks; the
    order of the days does not matter and a second run appends nothing.  Files with
    another header are listed in ``set_aside_files``, and the others still load.
    The mart is replaced once both histories have their rows, so a run that stops
    earlier leaves the old mart and is finished by running it again.
    """
    lake, days = Lake(spark, root, warehouse), _range(from_date, to_date)
    batches = {}
    for dataset in (SALES, CUSTOMERS):
        stem, schema = FILES[dataset.name]
        headers = _stored_headers(spark, root, stem, *days)
        expected = is_expected(F.col("header"), schema)
        aside = _named(dataset, headers.where(~expected))
        unlisted = rows_not_in(aside, lake.table(SET_ASIDE, like=aside))
        if not unlisted.isEmpty():
            lake.append(SET_ASIDE, unlisted)
        records = read_by_header(spark, root, stem, headers.where(expected), schema, *days)
        batches[dataset] = unstored_rows(lake, dataset, dataset.stage(records))
    for dataset, rows in batches.items():
        if not rows.isEmpty() or not lake.holds(dataset.history):
            lake.append(dataset.history, rows)
    return publish(lake)


def recover_set_aside_files(spark, root: str, warehouse: str, from_date=None, to_date=None) -> DataFrame:
    """Load the sales files with a wrong header whose names are right; returns the rows they add.

    Their columns may come in any order and case, and with a byte-order mark.  Each
    value goes to the column its file names.  The rows that the sales history lacks
    are appended.  Afterwards ``set_aside_files`` lists of the sales files of these
    days only those that stay aside.
    """
    lake, days = Lake(spark, root, warehouse), _range(from_date, to_date)
    stem, schema = FILES[SALES.name]
    headers = _stored_headers(spark, root, stem, *days)
    wrong = headers.where(~is_expected(F.col("header"), schema))
    readable = has_same_names(F.col("header"), schema)
    records = read_by_header(spark, root, stem, wrong.where(readable), schema, *days)
    rows = unstored_rows(lake, SALES, SALES.stage(records)).select(*SALES_COLUMNS)
    if not rows.isEmpty():
        lake.append(SALES.history, rows)
    staying = _named(SALES, wrong.where(~readable))
    listed = lake.table(SET_ASIDE, like=staying)
    judged = _named(SALES, headers).select("dataset", "file_path")
    others = listed.join(judged, ["dataset", "file_path"], "left_anti").select(*staying.columns)
    lake.replace(SET_ASIDE, others.unionByName(staying))
    return rows
