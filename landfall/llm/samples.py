"""Bounded training samples that every run draws alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(row_id: Column, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its identifier as text, modulo ``folds``."""
    return F.crc32(row_id.cast("string").cast("binary")) % folds


def labelled_texts(texts: DataFrame, labels: DataFrame, row_id: str, per_label: int) -> list[tuple[str, object]]:
    """Text and label of at most ``per_label`` rows of each label, chosen by the hash of their identifier.

    ``labels`` has the columns ``row_id`` and ``label``.  Only the chosen rows'
    texts reach Spark's driver.
    """
    from pyspark.sql import Window

    order = Window.partitionBy("label").orderBy(F.xxhash64(row_id, F.lit(17)), row_id)
    chosen = labels.dropna().withColumn("place", F.row_number().over(order)) \
        .where(F.col("place") <= per_label).select(row_id, "label")
    rows = texts.select(row_id, "text").join(F.broadcast(chosen), row_id).select("text", "label", row_id).dropna(subset=["text"]).collect()
    return [(r[0], r[1]) for r in sorted(rows, key=lambda r: (r[2], r[0]))]
