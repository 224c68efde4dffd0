"""Language identification by compression.

For each language a sample of its text becomes a zstandard raw-content
dictionary.  A text is compressed once with every dictionary; the language whose
dictionary makes it smallest is the prediction, because the text repeats more of
what that dictionary holds.  A prediction whose lead over the second best is
narrow is marked as not certain.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.memory import batch_by_batch
from landfall.llm.samples import fold, labelled_texts

#: Sample texts of each language, and the bytes of them that its dictionary takes, at most.
SAMPLE_ROWS, DICTIONARY_BYTES = 400, 1 << 17
#: Bytes that a dictionary takes from one place of a text.
PIECE = 1 << 8
#: Texts are compressed in blocks of so many bytes, each with the fresh dictionary.
BLOCK = 1 << 11
LEVEL = 5
#: Least lead over the second best language, as a share of its compressed size, for a certain prediction.
MARGIN = 0.01
UNDETERMINED = "und"


def from_all_over(text: bytes, size: int) -> bytes:
    """At most ``size`` bytes of a text, in evenly spaced pieces from its start to its end."""
    if len(text) <= size:
        return text
    pieces = max(1, size // PIECE)
    length, step = size // pieces, (len(text) - size // pieces) / max(1, pieces - 1)
    return b"".join(text[int(i * step):int(i * step) + length] for i in range(pieces))


def dictionaries(rows: list[tuple[str, str]]) -> dict[str, bytes]:
    """Lower-case dictionary content by language from (text, language) rows.

    Every sampled text gives an equal part at most, taken from all over it, so one
    long text does not fill the dictionary.
    """
    by_language: dict[str, list[bytes]] = {}
    for text, language in rows:
        by_language.setdefault(language, []).append(text.lower().encode("utf-8", "replace"))
    found = {}
    for language, texts in sorted(by_language.items()):
        part = max(1, DICTIONARY_BYTES // len(texts))
        spare = DICTIONARY_BYTES - sum(min(part, len(t)) for t in texts)
        long = sum(len(t) > part for t in texts)
        part += spare // long if long else 0
        found[language] = b"\n".join(from_all_over(t, part) for t in texts)[:DICTIONARY_BYTES]
    return found


class CompressionClassifier:
    """Chooses the language whose dictionary compresses a text best; of equals, the first one given."""

    def __init__(self, contents: dict[str, bytes]):
        self._compressors = {}
        for language, content in contents.items():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self._compressors[language] = zstandard.ZstdCompressor(
                dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the lead is at least :data:`MARGIN`."""
        if not text or not self._compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        data = text.lower().encode("utf-8", "replace")
        sizes = sorted(((sum(len(c.compress(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK)), language)
                        for language, c in self._compressors.items()), key=lambda found: found[0])
        if len(sizes) == 1:
            return sizes[0][1], 1.0, True
        lead = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], lead / (lead + MARGIN), lead >= MARGIN


def detect_language(contents: dict[str, bytes], text: Column) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``certain`` for each text.

    ``lang_pred`` is ``und`` for a null text and one without letters.
    """

    @F.pandas_udf("lang_pred string, score double, certain boolean")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(contents)
        for texts in batch_by_batch(batches):
            yield pd.DataFrame([classifier.classify(t) for t in texts], columns=["lang_pred", "score", "certain"]) \
                .astype({"lang_pred": object, "score": float, "certain": bool})

    return detect(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold (2 of 4)."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    known = documents.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    contents = dictionaries(labelled_texts(documents.select("doc_id", "text"), known, "doc_id", SAMPLE_ROWS))
    common = [r[0] for r in known.dropna().groupBy("label").count().orderBy(F.desc("count"), "label").collect()]
    contents = {language: contents[language] for language in common if language in contents}
    return documents.select("doc_id", held_out.alias("held_out"),
                            detect_language(contents, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")
