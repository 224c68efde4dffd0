"""Exports of warehouse tables as files other tools can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from landfall.plans.staging import SALES_HISTORY
from landfall.sources.csvfiles import read_back, write_csv
from landfall.sources.scratch import scratch_root
from landfall.sources.tables import Lake


def export_csv(spark, root: str, table: str, target: str) -> DataFrame:
    """Write a warehouse table as headered CSV at ``target`` and return it read back."""
    source = Lake(spark, root).table(table)
    write_csv(source, target)
    return read_back(spark, target, source.schema)


def csv_sink_roundtrip(spark, root: str, target: str | None = None) -> DataFrame:
    """Export sales_history as CSV (replacing earlier output) and read it back unchanged.

    Without a ``target`` the files go to a fresh folder in the session's
    shared scratch space.
    """
    target = target or f"{scratch_root(spark)}/sales_history_csv"
    return export_csv(spark, root, SALES_HISTORY, target)


# Reference SQL (DuckDB): the rows read back are the table itself.
CSV_SINK_ROUNDTRIP_SQL = """
SELECT order_id, id, createtime, product, quantity, unit_price, amount, payment, note, shop FROM sales_history"""
