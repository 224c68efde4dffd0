"""Exact deduplication by sorting content.

Rows are sorted by their text with white space runs made one space, so equal
texts become neighbours; a row equal to the one before it is a copy.  Spark
does the sort in two steps:

1. Splitters taken from a sample of the rows cut the order into as many ranges
   as there are shuffle partitions, and every row is sent to its range.  The
   order ends with the identifier, so a text that a third of all rows share is
   cut into many ranges like any other stretch of rows.
2. Each range is sorted (spilling to disk where needed) and every row is
   compared in full with the row before it.

A group of copies that crosses a range border shows up as the last run of one
range and the first run of the next; those runs (two per range at most) are
joined by their digest.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.sources.scratch import materialize

#: Leading characters of a text that order it; the digest orders texts that agree on them.
HEAD_CHARS = 32
#: Sampled rows per range from which the splitters are taken.
SAMPLE_PER_RANGE = 60


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _splitters(keyed: DataFrame, ranges: int) -> list:
    """At most ``ranges - 1`` evenly spaced sort keys from a sample of ``keyed``."""
    rows = keyed.count()
    if rows == 0 or ranges < 2:
        return []
    fraction = min(1.0, SAMPLE_PER_RANGE * ranges / rows)
    sample = sorted(tuple(r) for r in keyed.sample(fraction, seed=7).collect())
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


def _range_of(key: Column, splitters: list) -> Column:
    """Number of splitters at or below ``key``, found by halving steps."""
    if not splitters:
        return F.lit(0)
    cuts = F.array(*[F.struct(F.lit(head).alias("head"), F.lit(digest).alias("digest"), F.lit(row_id).alias("id"))
                     for head, digest, row_id in splitters])
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(splitters).bit_length()))])

    def advance(found: Column, step: Column) -> Column:
        reachable = found + step <= len(splitters)
        return F.when(reachable & (F.get(cuts, found + step - 1) <= key), found + step).otherwise(found)

    return F.aggregate(steps, F.lit(0), advance)


def exact_duplicates(rows: DataFrame, row_id: str = "doc_id", text: str = "text",
                     ranges: int | None = None) -> DataFrame:
    """One row per input row: the identifier, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows whose normalised texts are identical form a group.  ``keep_id`` is the
    group's smallest identifier, and exactly one row of the group has ``kept``
    true.  A null text counts as empty; a null identifier sorts last, so it is
    kept only where no row of the group has one; repeated rows are copies of
    each other.  Other columns of ``rows`` are not read.  An empty table gives
    an empty result.
    """
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = F.lit((1 << 63) - 1)
    keyed = rows.select(F.col(row_id).cast("long").alias("id"), normalised(F.col(text)).alias("norm"))
    keyed = keyed.select("id", "norm", F.sha2("norm", 256).alias("digest"))
    key = F.struct(F.substring("norm", 1, HEAD_CHARS).alias("head"), "digest", F.coalesce("id", last).alias("id"))
    splitters = _splitters(keyed.select(key.alias("k")).select("k.*"), ranges)

    placed = keyed.withColumn("range", _range_of(key, splitters)) \
        .repartitionById(len(splitters) + 1, F.col("range"))
    order = [F.substring("norm", 1, HEAD_CHARS), F.col("digest"), F.col("norm"), F.col("id").asc_nulls_last()]
    in_order = Window.partitionBy("range").orderBy(*order)
    compared = placed.select(
        "range", "id", "digest", F.row_number().over(in_order).alias("place"),
        F.coalesce(F.lag("norm").over(in_order) == F.col("norm"), F.lit(False)).alias("copy"))
    so_far = Window.partitionBy("range").orderBy("place")
    runs = compared.select("range", "id", "digest", "copy",
                           F.sum(F.when(F.col("copy"), 0).otherwise(1)).over(so_far).alias("run"))
    whole_run = Window.partitionBy("range", "run")
    runs = materialize(runs.select(
        "range", "run", "id", F.unhex("digest").alias("digest"), "copy",
        F.min("id").over(whole_run).alias("run_id"), F.count(F.lit(1)).over(whole_run).alias("run_size"),
        (F.col("run") == F.max("run").over(Window.partitionBy("range"))).alias("at_end")))

    # Runs at the borders of ranges: two per range, whatever the size of the table.
    border = runs.where(~F.col("copy") & ((F.col("run") == 1) | F.col("at_end"))) \
        .select("range", "run", "digest", "run_id", "run_size")
    same = Window.partitionBy("digest")
    border = border.select("range", "run", F.min("run_id").over(same).alias("group_id"),
                           F.sum("run_size").over(same).alias("size"),
                           (F.col("range") > F.min("range").over(same)).alias("continued"))
    joined = runs.join(F.broadcast(border), ["range", "run"], "left")
    return joined.select(
        F.col("id").alias(row_id), F.coalesce("group_id", "run_id").alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        (~F.col("copy") & ~F.coalesce("continued", F.lit(False))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


DOCUMENT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(norm) AS text_sha256
FROM d WINDOW same AS (PARTITION BY norm)
"""
