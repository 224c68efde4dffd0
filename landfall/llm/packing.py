"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, number of documents, and attention cost
(the sum of squared lengths).  Pieces are placed longest first.  Among the open
sequences with room in every dimension, the piece goes to the one with the
smallest weighted norm of what remains, or with the largest weighted dot product
of demand and remaining room; if none has room it opens a new one.

Documents longer than a sequence are cut into full sequences and a rest.
Tokenizing runs where the documents are read; only the pieces' lengths are
shuffled, into groups of some ten thousand pieces, and each group is packed by
one task.  A group wastes about one sequence in several thousand, whatever the
size of the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.memory import batch_by_batch
from landfall.llm.tokens import REMEMBERED, word_tokenizer
from landfall.sources.scratch import materialize

#: Pieces packed by one task.
GROUP_PIECES = 16384
#: Token id after every document.
END_OF_TEXT = 0

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                     ("length", pa.int64()), ("ids_crc32", pa.int64())])


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_attention: float,
             weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3), rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every capacity holds for every sequence.

    A piece that alone exceeds the attention capacity gets a sequence of its own.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    capacity = np.array([max_tokens, max_documents, max_attention], float)
    scale = np.asarray(weights, float)
    left = np.empty((3, len(lengths)))  # of open sequences, as shares of the capacities
    name = np.empty(len(lengths), np.int64)
    opened = used = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2]) / capacity
        after = left[:, :used] - need[:, None]
        fits = after.min(axis=0) >= -1e-12 if used else np.zeros(0, bool)
        if fits.any():
            score = scale @ (after ** 2) if rule == "norm" else -((scale * need) @ left[:, :used])
            at = int(np.where(fits, score, np.inf).argmin())
        else:
            at, used = used, used + 1
            left[:, at], name[at] = 1.0, opened
            opened += 1
        sequence[i], offset[i] = name[at], round((1.0 - left[0, at]) * max_tokens)
        left[:, at] -= need
        if left[:, at].min() * max_tokens < 0.5 and left[0, at] * max_tokens < 0.5:  # full: the last open one takes its place
            used -= 1
            left[:, at], name[at] = left[:, used], name[used]
    return sequence, offset


def _cut(path: str, max_tokens: int, remembered: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end, width = np.array([END_OF_TEXT], "<u4").tobytes(), 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(path, remembered).encode
        for batch in batch_by_batch(batches, uses_kept=True):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 5, _PIECES)], schema=_PIECES)

    return cut


def pack_documents(documents: DataFrame, tokenizer: str, max_tokens: int = 2048, max_documents: int | None = None,
                   max_attention: float | None = None, rule: str = "norm", remembered: int = REMEMBERED) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``tokenizer`` is the path of a word-level vocabulary file that every worker
    can read.  Each document's ids end with :data:`END_OF_TEXT`, so a null or
    empty text is a piece of one token.  ``start`` counts the document's ids
    before the piece, ``offset`` the sequence's ids before it.  Without
    ``max_documents`` and ``max_attention`` only tokens limit a sequence.
    Workers keep the ids of ``remembered`` words: fewer take less memory and more time.
    Repeated rows are packed as separate documents; other columns of
    ``documents`` are not read; an empty table gives an empty result.
    """
    pieces = materialize(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                         .mapInArrow(_cut(tokenizer, max_tokens, remembered),
                                     "doc_id long, piece int, start long, length long, ids_crc32 long"))
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    limits = (max_tokens, max_documents or max_tokens, max_attention or float(max_tokens) ** 2)

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), *limits, rule=rule)
        return group.drop(columns="part").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    return pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy("part").applyInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary that sequences are packed for; its folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary_path(tokenizer_dir))
