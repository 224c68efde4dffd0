"""Shards of near equal bytes, as a minimax partition of an ordered list.

Equal texts are never separated.  Texts are ordered by their hash and the order
is divided into a fixed number of cells; a cell's rows move together, and equal
texts always share a cell.  The sizes of the cells, a list of fixed length at
every table size, are what is partitioned: binary search finds the smallest
capacity at which greedy filling needs no more than the allowed shards, and the
list is cut there.  The search is repeated for the cells behind each cut, so
one very large group of copies does not leave the other shards uneven.

The rows are handled by DataFrame operations only.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.sources.scratch import materialize

#: Cells of the hash order: each holds about 1/1000 of one of 16 shards.
CELLS = 16384


def fill(ends: list[int], start: int, capacity: int) -> int:
    """First group after ``start`` that no longer fits; ``ends[i]`` is the size of the first ``i`` groups."""
    return bisect_right(ends, ends[start] + capacity) - 1


def feasible(ends: list[int], start: int, shards: int, capacity: int) -> bool:
    """Whether the groups from ``start`` on fit into ``shards`` shards of ``capacity``."""
    for _ in range(shards):
        start = fill(ends, start, capacity)
    return start == len(ends) - 1


def smallest_capacity(ends: list[int], start: int, shards: int) -> int:
    low, high = -(-(ends[-1] - ends[start]) // shards), ends[-1] - ends[start]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(ends, start, shards, middle) else (middle + 1, high)
    return low


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """Index of the first group of every shard but the first, for groups in the order given.

    A shard ends as near to an equal share of what is left as the capacity
    allows, both for itself and for the shards behind it.
    """
    ends, start, cuts = [0, *accumulate(sizes)], 0, []
    for left in range(shards, 1, -1):
        capacity, share = smallest_capacity(ends, start, left), ends[start] + (ends[-1] - ends[start]) / left
        furthest = fill(ends, start, capacity)
        nearest = min(bisect_left(ends, share, start, furthest), furthest)
        if nearest > start and share - ends[nearest - 1] < ends[nearest] - share:
            nearest -= 1
        start = nearest if feasible(ends, nearest, left - 1, capacity) else furthest
        cuts.append(start)
    return cuts


def assign_shards(rows: DataFrame, shards: int = 16, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Identifier, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus 1.  Rows of equal texts share a
    shard; a null text counts as the empty one.  ``slot`` numbers a shard's
    rows from 0 without gaps, by identifier within blocks.  Repeated rows each
    get a slot; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    sized = materialize(rows.select(
        F.col(row_id).alias("id"), (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("crc"), F.pmod(F.xxhash64(content), F.lit(CELLS)).alias("cell")))

    cells = sorted(tuple(r) for r in sized.groupBy("cell").agg(F.sum("size")).collect())  # CELLS rows at most
    share = sum(size for _, size in cells) / shards
    cells.sort(key=lambda c: c[1] < share)  # those that fill a shard alone come first
    cuts = cut_points([size for _, size in cells], shards)
    placed = [(cell, bisect_right(cuts, i)) for i, (cell, _) in enumerate(cells)]
    shard_of = spark.createDataFrame(placed, "cell long, shard int")

    # Slots: rows are numbered within blocks of a shard, after the rows of its earlier blocks.
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = sized.join(F.broadcast(shard_of), "cell") \
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    counts = dealt.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("id", "size", "crc")
    numbered = dealt.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(offsets), ["shard", "block"]).select(
        F.col("id").alias(row_id), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("offset") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    dealt = assign_shards(spark.read.parquet(f"{root}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
