"""Selecting rows of a large table by a list of identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Identifiers sent to every worker at most: 32 MB.  A longer list is joined by shuffling both sides.
BROADCAST_IDS = 4_000_000


def select_ids(rows: DataFrame, ids: DataFrame, key: str, keep: bool = True) -> DataFrame:
    """``rows`` whose ``key`` is among ``ids`` (one column of that name), or is not, with ``keep`` false.

    Where the list is short enough to be sent to every worker, the rows stay
    where they are.  ``ids`` is evaluated twice, so it should be a stored table.
    """
    few = ids.count() <= BROADCAST_IDS
    return rows.join(F.broadcast(ids) if few else ids, key, "left_semi" if keep else "left_anti").select(*rows.columns)
