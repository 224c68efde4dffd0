"""Token totals kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so a batch of changes
only needs its own sums: a new document adds its tokens, a deleted one subtracts
them, and a revised one subtracts the old count and adds the new.  A batch's
sums are stored under the batch's name and become visible all at once; a batch
that is committed again is already there and changes nothing.  The totals are
the sums over all committed batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.memory import batch_by_batch
from landfall.llm.tokens import word_tokenizer
from landfall.sources.tables import HadoopFiles

DIMENSIONS = ["source", "lang", "tokenizer"]


def count_tokens(documents: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of every document; a null text has no tokens.

    ``tokenizer`` is the path of a word-level vocabulary file that every worker
    can read, ``version`` its name in the totals.
    """
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = word_tokenizer(tokenizer).encode
        for texts in batch_by_batch(batches, uses_kept=True):
            yield pd.Series([len(encode(t)) // 4 if t else 0 for t in texts], dtype="int64")

    return documents.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), count("text").alias("tokens"))


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that turn the counts ``before`` into ``after``: each old row with sign -1, each new one with 1.

    Both hold the affected documents only (either may be empty).  A row present
    on both sides cancels out.
    """
    columns = [*DIMENSIONS, "tokens"]
    return after.select(*columns, F.lit(1).alias("sign")).unionAll(before.select(*columns, F.lit(-1).alias("sign")))


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Add a batch of signed changes to the totals in ``store``; false if the batch was committed before.

    The batch's sums are written aside and renamed into place, so a failed run
    leaves nothing that counts and can be repeated.
    """
    files, target = HadoopFiles(changes.sparkSession), f"{store.rstrip('/')}/batch={batch}"
    if files.exists(target):
        return False
    aside = f"{store.rstrip('/')}/_unfinished-{uuid.uuid4().hex}"
    changes.groupBy(*DIMENSIONS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")) \
        .where("documents != 0 OR tokens != 0").write.parquet(aside)
    files.rename(aside, target)
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches, without groups that have become empty."""
    return spark.read.parquet(store).groupBy(*DIMENSIONS) \
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 OR tokens != 0")
