"""Ranked lexical search: the best documents for every query text, by exact integer scores.

Scores are sums over the terms of a query, so all of them are one matrix product:
the queries' term weights times the documents' term impacts.  Documents stay where
they are.  A task turns them into tiles of a few hundred, keeps only the terms that
both the tile and a tile of queries have, and multiplies the two dense blocks.

The factors are whole numbers below 2**20 and a block has at most 2**13 terms, so
every sum stays below 2**53 and is exact in float64, in whatever order it is added
up.  A task keeps the best documents of each query over all of its tiles, with
equal scores decided by identifier, and the tasks' lists are merged at the end.

The queries' terms go to the workers in blocks of a fixed size of text; further
blocks are further passes over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.memory import batch_by_batch
from landfall.llm.words import LETTERS_AND_DIGITS, slices, word_hashes

TOP = 10
#: Bytes of query text whose terms are sent to the workers at once.
BLOCK_BYTES = 1 << 20
QUERY_TILE, DOCUMENT_TILE = 256, 512
#: Factors are below 2**DIGIT and 2**TERM_BITS terms are added up at once: 2 * DIGIT + TERM_BITS = 53.
DIGIT, TERM_BITS = 20, 13

Batches = Iterator[pa.RecordBatch]


@dataclass
class Queries:
    """Terms of some query texts: the distinct ones, and one entry for each query and term."""

    names: list[str | None]
    terms: np.ndarray  # sorted hashes
    query: np.ndarray  # of each entry, ascending
    term: np.ndarray  # of each entry, as position in ``terms``
    weight: np.ndarray  # of each entry; occurrences until the corpus is known
    documents: int = 0  # with at least one term
    words: int = 0  # of all documents


def query_terms(items: list[tuple[str | None, str | None]]) -> Queries:
    """Terms of (identifier, text) items with their occurrences."""
    query, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for row, end, data, offsets in slices(pa.array([text or "" for _, text in items], pa.large_string())):
        words, bounds = word_hashes(data, offsets, LETTERS_AND_DIGITS)
        hashes.append(words)
        query.append(np.repeat(np.arange(row, end), np.diff(bounds)))
    terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
    entries, times = np.unique(np.concatenate(query) * len(terms) + term, return_counts=True)
    size = max(1, len(terms))
    return Queries([name for name, _ in items], terms, entries // size, entries % size, times)


def occurrences(terms: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For tiles of documents: first row, words of each document, then document, term and count of each pair that occurs."""
    for row, end, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets, LETTERS_AND_DIGITS)
        at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        hit = np.flatnonzero(terms[at] == words)
        pairs, times = np.unique((np.searchsorted(bounds, hit, "right") - 1) * len(terms) + at[hit], return_counts=True)
        length = np.diff(bounds)
        for first in range(0, end - row, DOCUMENT_TILE):
            tile = slice(*np.searchsorted(pairs, [first * len(terms), (first + DOCUMENT_TILE) * len(terms)]))
            yield (row + first, length[first:first + DOCUMENT_TILE], pairs[tile] // len(terms) - first,
                   pairs[tile] % len(terms), times[tile])


def _statistics(shared: Broadcast) -> Callable[[Batches], Batches]:
    """Documents that hold each term; behind the last term, all documents with terms and all words."""
    def count(batches: Batches) -> Batches:
        terms = shared.value
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batch_by_batch(batches):
            for _, length, _, term, _ in occurrences(terms, batch.column(0)):
                total[:-2] += np.bincount(term, minlength=len(terms))
                total[-2:] += [np.count_nonzero(length), length.sum()]
        at = np.flatnonzero(total)
        yield pa.record_batch({"at": pa.array(at, pa.int64()), "n": pa.array(total[at])})

    return count


def weighted(queries: Queries, totals: np.ndarray) -> Queries:
    """The queries with the weight that the corpus gives each term."""
    *holding, documents, words = totals.tolist()
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding], np.int64)
    return Queries(queries.names, queries.terms, queries.query, queries.term, queries.weight * weight[queries.term],
                   documents, words)


def exact_product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Product of matrices of whole numbers; ``impacts`` are below 2**20, the result fits 64 bits."""
    found = np.zeros((len(weights), impacts.shape[1]), np.int64)
    for first in range(0, weights.shape[1], 1 << TERM_BITS):
        block = impacts[first:first + (1 << TERM_BITS)].astype(np.float64)
        rest, place = weights[:, first:first + (1 << TERM_BITS)], 0
        while rest.any():  # once, unless a query repeats a term tens of times
            found += ((rest & ((1 << DIGIT) - 1)).astype(np.float64) @ block).astype(np.int64) << place
            rest, place = rest >> DIGIT, place + DIGIT
    return found


def tile_scores(queries: Queries, length: np.ndarray, document: np.ndarray, term: np.ndarray,
                times: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For tiles of queries: the first one, and its scores for a tile of documents."""
    norm = 25 + 75 * length * queries.documents // max(1, queries.words)
    impact = 1_000_000_000 * times // (1000 * times + 8 * norm[document])
    present = np.zeros(len(queries.terms), bool)
    present[term] = True
    column = np.zeros(len(queries.terms), np.int64)
    for first in range(0, len(queries.names), QUERY_TILE):
        tile = slice(*np.searchsorted(queries.query, [first, first + QUERY_TILE]))
        entry = np.flatnonzero(present[queries.term[tile]]) + tile.start
        if not len(entry):
            continue
        compact = np.unique(queries.term[entry])
        column[:] = -1
        column[compact] = np.arange(len(compact))
        weights = np.zeros((min(QUERY_TILE, len(queries.names) - first), len(compact)), np.int64)
        weights[queries.query[entry] - first, column[queries.term[entry]]] = queries.weight[entry]
        both = column[term] >= 0
        impacts = np.zeros((len(compact), len(length)), np.int64)
        impacts[column[term[both]], document[both]] = impact[both]
        yield first, exact_product(weights, impacts)


def best(found: np.ndarray, top: int) -> np.ndarray:
    """Of rows (query, score, identifier, its absence) the ``top`` best of each query."""
    found = found[:, np.lexsort((found[2], found[3], -found[1], found[0]))]
    start = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - start < top]


def _search(shared: Broadcast, top: int) -> Callable[[Batches], Batches]:
    def search(batches: Batches) -> Batches:
        queries = shared.value
        kept = np.zeros((4, 0), np.int64)
        least = np.ones(len(queries.names), np.int64)  # a document with this score can still be among the best
        for batch in batch_by_batch(batches):
            missing = np.asarray(batch.column(0).is_null())
            names = batch.column(0).fill_null(0).to_numpy()
            for row, length, *tile in occurrences(queries.terms, batch.column(1)):
                for first, scores in tile_scores(queries, length, *tile):
                    query, document = np.nonzero(scores >= least[first:first + len(scores), None])
                    new = np.stack([query + first, scores[query, document], names[row + document], missing[row + document]])
                    kept = best(np.concatenate([kept, new], axis=1), top)
                full = np.flatnonzero(np.bincount(kept[0], minlength=len(least)) == top)
                least[full] = kept[1][np.searchsorted(kept[0], full, "right") - 1]
        yield pa.record_batch({"query": pa.array(kept[0]), "score": pa.array(kept[1]),
                               "doc_id": pa.array(kept[2], mask=kept[3].astype(bool))})

    return search


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    Ranks start at 1; equal scores are ordered by ascending ``doc_id``, null last.
    Only scores above 0 count, so an item without terms that documents have has no
    rows.  Null and empty texts have no terms.  Repeated items are searched once;
    different texts under one ``item_id`` each have their own ranks.  Repeated
    documents each have a place.  Other columns are not read; empty tables on either
    side give an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    dealt = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    results = spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    for block in range(blocks):
        own = dealt.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        queries = query_terms([tuple(r) for r in own])
        if not len(queries.terms):
            continue
        totals = np.zeros(len(queries.terms) + 2, np.int64)
        terms = spark.sparkContext.broadcast(queries.terms)
        for at, n in texts.select("text").mapInArrow(_statistics(terms), "at long, n long").groupBy("at").agg(F.sum("n")).collect():
            totals[at] = n
        shared = spark.sparkContext.broadcast(weighted(queries, totals))
        found = texts.mapInArrow(_search(shared, top), "query long, score long, doc_id long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(queries.names)), "query long, item_id string")
        results = results.unionAll(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return results


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
