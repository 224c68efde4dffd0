"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  The first one
gives every row a key, ``row_key``, that is stored with it; the next ones decide
by that key, since identifiers can be missing or repeated.  All stages but the
last return documents with the columns they came with.

What runs in Python is stored before a stage returns, so that texts reach the
workers in small batches whoever writes the stage's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import content_sort, decontamination, near_duplicates, packing, quality
from landfall.llm.memory import small_batches
from landfall.llm.rows import select_ids
from landfall.sources.scratch import materialize

MIN_QUALITY = 0.3
#: Words whose token ids a worker keeps; few, since executors are fuller after the earlier stages.
REMEMBERED_WORDS = 100_000


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, does not reject."""
    network = quality.train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    good = docs.where(quality.quality_score(network, F.col("text")) >= MIN_QUALITY)
    with small_batches(spark):
        return materialize(good.withColumn("row_key", F.monotonically_increasing_id()))


def _keyed(docs: DataFrame) -> DataFrame:
    """The texts with their rows' keys as identifiers."""
    return docs.select(F.col("row_key").alias("doc_id"), "text")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are in ``rejected``."""
    return select_ids(docs, materialize(rejected), "row_key", keep=False)


def _one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each group of rows (``row_key, group``) the one with the smallest identifier; one without only if none has any."""
    named = materialize(groups.join(docs.select("row_key", "doc_id"), "row_key"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    kept = named.groupBy("group").agg(first).select("first.row_key")
    return _without(docs, named.select("row_key").join(kept, "row_key", "left_anti"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest identifier."""
    found = content_sort.exact_duplicates(_keyed(docs))
    return _one_of_each(docs, found.where("group_size > 1").select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group")))


def one_of_each_component(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked as near duplicates, the one with the smallest identifier."""
    found = near_duplicates.near_duplicates(_keyed(docs))
    return _one_of_each(docs, found.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    with small_batches(spark):
        found = decontamination.contamination(_keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
        return _without(docs, found.where(F.size("hit") > 0).select(F.col("doc_id").alias("row_key")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    with small_batches(spark):
        return materialize(packing.pack_documents(docs, packing.vocabulary_path(), remembered=REMEMBERED_WORDS))


STAGES = [
    ("quality", good_quality),
    ("exact_copies", one_of_each_text),
    ("near_duplicates", one_of_each_component),
    ("benchmarks", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
