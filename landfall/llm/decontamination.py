"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is a set of windows of ten consecutive words (a shorter item is
one window).  A document holds a window only if it holds all of the window's
shingles, so one shingle is enough to find it: the join uses the one that the
corpus has least often.  Each place where a document has such a shingle is a
candidate start of the window; its position must leave room for the whole window
inside the document, and then every word is compared.

Documents are never shuffled.  The windows go to the workers in blocks of a
fixed size, so a benchmark collection of any size needs bounded memory; further
blocks are further passes over the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.memory import batch_by_batch
from landfall.llm.words import LETTERS_AND_DIGITS, mix, shingle_hashes, slices, word_hashes
from landfall.sources.scratch import materialize

WINDOW = 10  # words
SHINGLE = 3  # words
#: Bytes of benchmark text sent to the workers at once.
BLOCK_BYTES = 16 << 20


@dataclass
class Windows:
    """Distinct windows of some items, each given by its place in the items' words."""

    words: np.ndarray  # hashes of all items' words, back to back
    first: np.ndarray  # by window: place of its first word
    length: np.ndarray  # by window: number of words
    names: list[str]  # identifiers of the items
    held: np.ndarray  # by window, with an end: where its items begin in holders
    holders: np.ndarray  # places in names
    keys: dict[int, np.ndarray]  # by shingle size: sorted distinct shingles of the windows
    joined: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by size: sorted shingle, window, place in it

    def items(self, window: int) -> list[str]:
        """Identifiers of the items that have the window."""
        return [self.names[i] for i in self.holders[self.held[window]:self.held[window + 1]]]


def _item_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts back to back, and the number of words in each text."""
    words, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, data, offsets in slices(texts):
        found, bounds = word_hashes(data, offsets, LETTERS_AND_DIGITS)
        words.append(found)
        counts.append(np.diff(bounds))
    return np.concatenate(words), np.concatenate(counts)


def item_windows(items: list[tuple[str | None, str | None]]) -> Windows:
    """Windows of (identifier, text) items; a null identifier's windows count, but name no item."""
    words, counts = _item_words(pa.array([text for _, text in items], pa.large_string()))
    many = np.where(counts > 0, np.maximum(1, counts - WINDOW + 1), 0)
    item = np.repeat(np.arange(len(items)), many)
    first = np.arange(many.sum()) + np.repeat(np.cumsum(counts) - counts - np.cumsum(many) + many, many)
    length = np.minimum(counts, WINDOW)[item]

    digest = np.zeros(len(first), np.uint64)
    for size in np.unique(length).tolist():
        of_size = length == size
        digest[of_size] = mix(shingle_hashes(words, size)[first[of_size]] + np.uint64(size))
    _, one, window = np.unique(digest, return_index=True, return_inverse=True)

    names = sorted({name for name, _ in items if name is not None})
    place = {name: i for i, name in enumerate(names)}
    number = np.array([place.get(name, -1) for name, _ in items], np.int64)[item]
    pairs = np.unique((window * max(1, len(names)) + number)[number >= 0])
    held = np.searchsorted(pairs, np.arange(len(one) + 1) * max(1, len(names)))
    windows = Windows(words, first[one], length[one], names, held, pairs % max(1, len(names)), {}, {})
    for size in np.unique(np.minimum(windows.length, SHINGLE)).tolist():
        shingles = shingle_hashes(words, size)
        inside = np.zeros(len(shingles), bool)
        for _, _, at in _places(windows, size):
            inside[at] = True
        windows.keys[size] = np.unique(shingles[inside])
    return windows


def _places(windows: Windows, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each place in a window: the windows with a shingle of ``size`` there, and where it is in the words."""
    own = np.flatnonzero(np.minimum(windows.length, SHINGLE) == size)
    for place in range(WINDOW - size + 1):
        own = own[windows.length[own] >= place + size]
        yield place, own, windows.first[own] + place


def choose_rarest(windows: Windows, counts: dict[int, np.ndarray]) -> Windows:
    """Fill ``joined`` with each window's rarest shingle; ``counts`` follow ``windows.keys``."""
    for size, keys in windows.keys.items():
        shingles = shingle_hashes(windows.words, size)
        # Shingles across two items get any count; no window holds them.
        frequency = counts[size][np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)]
        least = np.full(len(windows.length), np.iinfo(np.int64).max)
        chosen = np.zeros(len(windows.length), np.int64)
        for place, own, at in _places(windows, size):
            count = frequency[at]
            rarer = count < least[own]
            least[own[rarer]], chosen[own[rarer]] = count[rarer], place
        own = np.flatnonzero(np.minimum(windows.length, SHINGLE) == size)
        rarest = shingles[windows.first[own] + chosen[own]]
        order = np.argsort(rarest, kind="stable")
        windows.joined[size] = rarest[order], own[order], chosen[own][order]
    return windows


def _counter(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value
        totals = {size: np.zeros(len(k), np.int64) for size, k in keys.items()}
        for batch in batch_by_batch(batches):
            for _, _, data, offsets in slices(batch.column(0)):
                words, _ = word_hashes(data, offsets, LETTERS_AND_DIGITS)
                for size, k in keys.items():
                    found = shingle_hashes(words, size)
                    at = np.minimum(np.searchsorted(k, found), len(k) - 1)
                    totals[size] += np.bincount(at[k[at] == found], minlength=len(k))
        for size, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.record_batch({"size": pa.array(np.full(len(at), size, np.int32)), "at": pa.array(at),
                                   "n": pa.array(total[at])})

    return count


def find_windows(windows: Windows, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence in texts given as :func:`word_hashes`: its window and the position of its first word."""
    found_windows, found_starts = [], []
    for size, (keys, window, place) in windows.joined.items():
        shingles = shingle_hashes(words, size)
        low = np.searchsorted(keys, shingles)
        hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == shingles)
        low = low[hit]
        many = np.searchsorted(keys, shingles[hit], "right") - low
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        position, which = np.repeat(hit, many), window[entry]
        start = position - place[entry]
        text = np.searchsorted(bounds, position, "right") - 1
        inside = (start >= bounds[text]) & (start + windows.length[which] <= bounds[text + 1])
        start, which = start[inside], which[inside]
        for i in range(WINDOW):
            within = windows.length[which] > i
            word = windows.words[np.minimum(windows.first[which] + i, len(windows.words) - 1)]
            same = ~within | (words[np.minimum(start + i, len(words) - 1)] == word)
            start, which = start[same], which[same]
        found_windows.append(which)
        found_starts.append(start)
    return np.concatenate([np.zeros(0, np.int64), *found_windows]), np.concatenate([np.zeros(0, np.int64), *found_starts])


def _finder(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batch_by_batch(batches):
            for row, end, data, offsets in slices(batch.column(1)):
                words, bounds = word_hashes(data, offsets, LETTERS_AND_DIGITS)
                which, start = find_windows(windows, words, bounds)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + windows.length[which], -1)
                hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                edges = np.searchsorted(hit, bounds)
                items: list[set[str]] = [set() for _ in range(row, end)]
                texts = np.searchsorted(bounds, start, "right") - 1
                for text, window in np.unique(np.stack([texts, which]), axis=1).T.tolist():
                    items[text].update(windows.items(window))
                local = hit - bounds[np.searchsorted(bounds, hit, "right") - 1]
                yield pa.record_batch({
                    "row": batch.column(2).slice(row, end - row),
                    "doc_id": batch.column(0).slice(row, end - row), "n_words": pa.array(np.diff(bounds)),
                    "hit": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(local, pa.int64())),
                    "items": pa.array([sorted(i) for i in items], pa.list_(pa.string()))})

    return find


def _blocks(benchmark: DataFrame, blocks: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """Items in that many blocks of similar size."""
    dealt = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    for i in range(blocks):
        yield [tuple(r) for r in dealt.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()]


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, hit, items``.

    ``hit`` has the positions of the words inside any occurrence of a benchmark
    window, ``items`` the sorted identifiers, as strings, of the items with such
    a window.  Null and empty texts have no words, as documents and as items.
    Repeated items count once.  Repeated documents each have a row.  Other
    columns are not read; empty tables on either side give no hits.
    """
    spark = documents.sparkSession
    blocks = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             F.monotonically_increasing_id().alias("row"))
    if blocks > 1:  # the findings of all passes are brought together by row, so its number must not change
        texts = materialize(texts)
    found = []
    for items in _blocks(benchmark, blocks):
        windows = item_windows(items)
        keys = spark.sparkContext.broadcast(windows.keys)
        counts = {size: np.zeros(len(k), np.int64) for size, k in windows.keys.items()}
        if counts:
            counted = texts.select("text").mapInArrow(_counter(keys), "size int, at long, n long")
            for size, at, n in counted.groupBy("size", "at").agg(F.sum("n")).collect():
                counts[size][at] = n
        ready = spark.sparkContext.broadcast(choose_rarest(windows, counts))
        found.append(texts.mapInArrow(_finder(ready), "row long, doc_id long, n_words long, hit array<long>, items array<string>"))
    if len(found) == 1:
        return found[0].drop("row")
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return every.groupBy("row", "doc_id", "n_words").agg(merged("hit"), merged("items")).drop("row")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words and items shared with the benchmark."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", F.size("hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hit") > 0).alias("contaminated"))
