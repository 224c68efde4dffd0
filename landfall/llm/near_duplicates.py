"""Near duplicates: an exact Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more, and linked documents form a component.

1. Documents with equal sets become one class, represented by one of them.
2. Similar sets share one of their rarest shingles.  Every set takes part in the
   lists of its rarest fifth of shingles; rarity comes from counts over all
   documents.  Shingles whose lists are equal give one list.
3. Each set is compared with one other set, the leader of the list that suits it
   best.  A list is led by the member that shares its rare shingles most: copies
   are close to their original, but not always to each other, and an original
   shares nearly all it has.  Sets that stay alone get new leaders from among
   themselves until nothing more is linked.  A large family of copies so falls
   into place with few comparisons each, whatever its identifiers.  No two sets
   are compared twice.
4. What is left are pairs of different components in one list.  They are found
   by an R-tree of count vectors (:mod:`landfall.llm.count_tree`) joined with
   itself, which skips pairs within a component, and pairs whose counts rule
   out the similarity.  A pair is passed over in lists of shingles behind which
   too few others follow to be shared; the list of its rarest common shingle
   is never one of them if it is similar.
5. Every pair of steps 3 and 4 is verified on the whole sets, after it has passed
   a much finer count vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.count_tree import GROUPS, count_vector, least_overlap, most_common, tree_join
from landfall.llm.memory import batch_by_batch, give_back, small_batches
from landfall.llm.rows import select_ids
from landfall.llm.words import NOT_SPACE, mix, shingle_hashes, slices, word_hashes
from landfall.operators.components import hang_on_smallest
from landfall.sources.scratch import materialize

SHINGLE = 5  # words
PERCENT = 80
#: Counters of the rarity table: a shingle is counted in the one its hash names.
COUNTERS = 1 << 16
COUNTER_ROWS = 64  # rows in which a task hands on its counters
#: Members of a list joined in one task; longer lists are joined in pairs of blocks.
LIST_BLOCK = 8192
#: Bytes of sets in a tile of small families, and in a chunk of a large one, on average.
TILE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def _sets(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Distinct shingles of each text, in stretches of texts; a text of fewer words is one shingle."""
    for _, _, data, offsets in slices(texts):
        words, bounds = word_hashes(data, offsets, NOT_SPACE)
        shingles = shingle_hashes(words, SHINGLE)
        yield [np.unique(shingles[start:end - SHINGLE + 1]) if end - start >= SHINGLE
               else mix(shingle_hashes(words[start:end], end - start) + np.uint64(end - start))[:end > start]
               for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _counter_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def _count(batches: Batches) -> Batches:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batch_by_batch(batches):
        for sets in _sets(batch.column(0)):
            total += np.bincount(_counter_of(np.concatenate(sets)), minlength=COUNTERS)
    if total.any():
        yield pa.record_batch({"part": pa.array(range(COUNTER_ROWS), pa.int32()),
                               "counts": pa.array([p.tobytes() for p in np.split(total, COUNTER_ROWS)], pa.binary())})


def rarity(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in all of ``texts`` (one column)."""
    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [key[0]], "counts": [sum(np.frombuffer(c, np.int64) for c in rows["counts"]).tobytes()]})

    parts = texts.mapInArrow(_count, "part int, counts binary").groupBy("part") \
        .applyInPandas(add, "part int, counts binary").collect()
    total = np.zeros((COUNTER_ROWS, COUNTERS // COUNTER_ROWS), np.int64)
    for part, counts in parts:
        total[part] = np.frombuffer(counts, np.int64)
    return total.ravel()


def _describe(counts: Broadcast, percent: int) -> Callable[[Batches], Batches]:
    """Size, identity, count vector and rarest shingles of every document's set."""
    def describe(batches: Batches) -> Batches:
        table = counts.value
        for batch in batch_by_batch(batches):
            row = 0
            for sets in _sets(batch.column(1)):
                rare = []
                for s in sets:
                    keep = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    rare.append(s[np.lexsort((s, table[_counter_of(s)]))[:keep]].view(np.int64))
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(row, len(sets)), "size": pa.array([len(s) for s in sets], pa.int64()),
                    "same": pa.array([np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s), initial=0)],
                                               np.uint64).tobytes() for s in sets], pa.binary()),
                    "point": pa.array([count_vector(s).tobytes() for s in sets], pa.binary()),
                    "rare": pa.array(rare, pa.list_(pa.int64()))})
                row += len(sets)

    return describe


def _only_sets(groups: bool) -> Callable[[Batches], Batches]:
    """Every document's set: whole hashes, or only the groups that their first 16 bits name."""
    def only_sets(batches: Batches) -> Batches:
        for batch in batch_by_batch(batches):
            row = 0
            for sets in _sets(batch.column(1)):
                sent = [(s >> np.uint64(48)).astype(np.uint16) for s in sets] if groups else sets
                yield pa.record_batch({"id": batch.column(0).slice(row, len(sets)),
                                       "tokens": pa.array([s.tobytes() for s in sent], pa.binary())})
                row += len(sets)

    return only_sets


def _members(sent: bytes, groups: bool) -> np.ndarray:
    """Distinct members of a set as sent; equal groups are numbered, so that their common members are the smaller counts."""
    if not groups:
        return np.frombuffer(sent, np.uint64)
    found = np.frombuffer(sent, np.uint16).astype(np.int64)
    return (found << 32) + np.arange(len(found)) - np.searchsorted(found, found)


def _points(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, GROUPS)


def _bounded(percent: int) -> Callable[[pd.Series, pd.Series, pd.Series, pd.Series], pd.Series]:
    """Share of the needed overlap that the count vectors allow; under 1 the pair cannot be similar."""
    def bound(p: pd.Series, q: pd.Series, m: pd.Series, n: pd.Series) -> pd.Series:
        if not len(p):
            return pd.Series(dtype=float)
        most = most_common(_points(pa.array(p)), _points(pa.array(q)))
        return pd.Series(most / least_overlap(m.to_numpy(), n.to_numpy(), percent))

    return F.pandas_udf(bound, "double")


def _compare(percent: int, groups: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The similar ones of the pairs of a tile, given the tile's sets."""
    def compare(pairs: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        give_back()  # what the tile before took
        tokens = {i: _members(t, groups) for i, t in zip(sets["id"], sets["tokens"])}

        def similar(a: int, b: int) -> bool:
            x, y = tokens[a], tokens[b]
            both = len(x) + len(y) - len(np.union1d(x, y))
            return 100 * both >= percent * (len(x) + len(y) - both)

        return pairs.loc[[similar(a, b) for a, b in zip(pairs["a"], pairs["b"])], ["a", "b"]]

    return compare


def _verified(pairs: DataFrame, documents: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar; ``sizes`` has the ``size`` of each set ``id``.

    Count vectors of 65,536 groups are compared first: they are a quarter of the
    bytes and lose no similar pair, so that few whole sets of other pairs are sent.
    """
    close = _compared(pairs, documents, sizes, percent, groups=True)
    return _compared(close, documents, sizes, percent, groups=False)


def _compared(pairs: DataFrame, documents: DataFrame, sizes: DataFrame, percent: int, groups: bool) -> DataFrame:
    """The pairs whose whole sets are similar, or with ``groups`` those whose count vectors do not rule it out.

    Pairs are compared in tiles, to which each set they need is sent once.  The
    pairs of a family (documents connected by pairs) share one tile; a large
    family is divided into chunks, with a tile for every two chunks.
    """
    pairs = materialize(pairs)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    hung = hang_on_smallest(pairs)
    token_bytes = 2 if groups else 8
    family = wanted.join(hung.withColumnRenamed("a", "doc_id"), "doc_id", "left") \
        .join(sizes.select(F.col("id").alias("doc_id"), (F.col("size") * token_bytes).alias("bytes")), "doc_id") \
        .select("doc_id", "bytes", F.coalesce("b", "doc_id").alias("family"))
    whole = family.groupBy("family").agg(F.sum("bytes").alias("whole"))
    chunks = F.ceil(F.col("whole") / TILE_BYTES)
    member = materialize(family.join(whole, "family").select(
        "doc_id", "bytes", "family", chunks.alias("chunks"), F.pmod(F.xxhash64("doc_id"), chunks).alias("chunk")))
    tiles = 1 + (member.agg(F.sum("bytes")).first()[0] or 0) // TILE_BYTES
    # Small families share tiles; every two chunks of a large one have a tile to themselves.
    tile = F.when(F.col("chunks") > 1, F.xxhash64("family", F.least("p", "q"), F.greatest("p", "q"))) \
        .otherwise(F.pmod(F.xxhash64("family"), F.lit(tiles)))
    placed = materialize(
        pairs.join(member.select(F.col("doc_id").alias("a"), "family", "chunks", F.col("chunk").alias("p")), "a")
        .join(member.select(F.col("doc_id").alias("b"), F.col("chunk").alias("q")), "b")
        .select("a", "b", tile.alias("tile")))
    sets = select_ids(documents, member.select("doc_id"), "doc_id").select("doc_id", "text") \
        .mapInArrow(_only_sets(groups), "id long, tokens binary")
    needed = placed.select(F.explode(F.array("a", "b")).alias("id"), F.col("tile").alias("to")).distinct()
    return placed.groupBy("tile").cogroup(needed.join(sets, "id").groupBy("to")) \
        .applyInPandas(_compare(percent, groups), "a long, b long")


def _across(percent: int) -> Callable[[Batches], Batches]:
    """Pairs of different components in each list of a partition sorted by list."""
    def search(rows: pa.Table) -> pa.RecordBatch:
        columns = {c: rows.column(c).to_numpy() for c in ("id", "size", "component", "block", "at")}
        points = _points(rows.column("point").combine_chunks())
        keys = np.stack([rows.column(c).to_numpy() for c in ("list", "low", "high")])
        starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))
        left, right = [], []
        for start, end in zip(starts, [*starts[1:], len(points)]):
            a, b = tree_join(points[start:end], columns["size"][start:end], columns["component"][start:end], percent)
            left.append(a + start)
            right.append(b + start)
        a, b = np.concatenate(left), np.concatenate(right)
        # Similar sets have their rarest common shingle where enough others follow in both.
        left_over = columns["size"] - columns["at"]
        enough = np.minimum(left_over[a], left_over[b]) >= least_overlap(columns["size"][a], columns["size"][b], percent)
        a, b = a[enough], b[enough]
        # In a task for two blocks of a list, pairs within one block belong to another task.
        own = (keys[1][a] == keys[2][a]) | (columns["block"][a] != columns["block"][b])
        a, b = columns["id"][a[own]], columns["id"][b[own]]
        return pa.record_batch({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    def across(batches: Batches) -> Batches:
        waiting: list[pa.RecordBatch] = []
        for batch in batch_by_batch(batches):
            if not len(batch):
                continue
            waiting.append(batch)
            rows = pa.Table.from_batches(waiting)
            same = np.ones(len(rows), bool)
            for c in ("list", "low", "high"):
                values = rows.column(c).to_numpy()
                same &= values == values[-1]
            whole = len(rows) - int(same.sum())  # the last list may go on in the next batch
            if whole:
                yield search(rows.slice(0, whole))
                waiting = rows.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield search(pa.Table.from_batches(waiting))

    return across


def _lists(classes: DataFrame) -> DataFrame:
    """``list, id, at`` for every shingle that several sets have among their rarest; equal lists once.

    ``at`` counts the set's rarer shingles.  Of equal lists the one of the rarest shingle
    stays, which is the first in all its sets.
    """
    # Counting and selecting read one and the same shuffle.
    postings = classes.select("id", F.posexplode("rare").alias("at", "token")).where("token IS NOT NULL").repartition("token")
    shared = postings.groupBy("token").agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("id")).alias("h"),
                                           F.min("at").alias("first")).where("members > 1")
    once = shared.groupBy("members", "h").agg(F.min(F.struct("first", "token")).alias("rarest"))
    return materialize(postings.join(once.select("members", F.col("rarest.token").alias("token")), "token")
                       .select(F.col("token").alias("list"), "id", "members", "at"))


def _led_links(lists: DataFrame, points: DataFrame, documents: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links ``a, b`` of similar sets, found by comparing every set with one leader at a time, and all pairs compared.

    Pairs have the larger identifier first.  A set whose leader stays the same is not compared with it again.
    """
    shared = lists.groupBy("id").agg(F.sum("members").alias("shared"))
    alone = materialize(lists.join(shared, "id").select("list", "id", "shared"))
    links, compared, bound = [], [], _bounded(percent)
    while not links or not links[-1].isEmpty():
        leader = alone.groupBy("list").agg(F.max(F.struct("shared", -F.col("id"))).alias("most"))
        led = alone.join(leader.select("list", (-F.col("most.col2")).alias("b")), "list").where("id != b") \
            .select(F.col("id").alias("a"), "b").distinct() \
            .join(points.select(F.col("id").alias("a"), F.col("size").alias("m"), F.col("point").alias("p")), "a") \
            .join(points.select(F.col("id").alias("b"), F.col("size").alias("n"), F.col("point").alias("q")), "b") \
            .where(F.least("m", "n") * 100 >= F.greatest("m", "n") * percent) \
            .select("a", "b", bound("p", "q", "m", "n").alias("share")).where("share >= 1")
        chosen = led.groupBy("a").agg(F.max(F.struct("share", -F.col("b"))).alias("best")) \
            .select("a", (-F.col("best.col2")).alias("b")) \
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        if compared:
            chosen = chosen.join(reduce(DataFrame.unionAll, compared), ["a", "b"], "left_anti")
        compared.append(materialize(chosen))
        links.append(materialize(_verified(compared[-1], documents, points, percent)))
        linked = links[-1].select(F.explode(F.array("a", "b")).alias("id")).distinct()
        alone = materialize(alone.join(linked, "id", "left_anti"))
    return reduce(DataFrame.unionAll, links), reduce(DataFrame.unionAll, compared)


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest identifier reachable by links, the
    document's own included.  A text of fewer than five words is one shingle.
    Null texts and texts without words have no shingles and no links.  Repeated
    rows each have a row.  Other columns are not read; an empty table gives an
    empty result.
    """
    with small_batches(documents.sparkSession):
        return _components(documents, percent)


def _components(documents: DataFrame, percent: int) -> DataFrame:
    """:func:`near_duplicates`; every step that needs Python is stored before this returns."""
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = spark.sparkContext.broadcast(rarity(documents.select("text")))
    described = materialize(documents.mapInArrow(
        _describe(counts, percent), "doc_id long, size long, same binary, point binary, rare array<long>"))
    classes = described.where("size > 0 AND doc_id IS NOT NULL").groupBy("same", "size") \
        .agg(F.min(F.struct("doc_id", "point", "rare")).alias("one"))
    classes = materialize(classes.select(F.col("one.doc_id").alias("id"), "same", "size", "one.point", "one.rare"))
    lists = _lists(classes)
    points = classes.select("id", "size", "point")

    links, compared = _led_links(lists, points, documents, percent)
    hung = hang_on_smallest(links)

    # All pairs of different components that share a list.
    component = F.coalesce("b", "id").alias("component")
    labelled = materialize(lists.join(hung.withColumnRenamed("a", "id"), "id", "left").select("list", "id", "members", "at", component))
    mixed = labelled.groupBy("list").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    blocks = F.ceil(F.col("members") / LIST_BLOCK).cast("long")
    placed = labelled.join(mixed.select("list"), "list", "left_semi").join(points, "id") \
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks)) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")
    across = placed.repartition("list", "low", "high").sortWithinPartitions("list", "low", "high") \
        .select("list", "low", "high", "id", "size", "component", "block", "at", "point") \
        .mapInArrow(_across(percent), "a long, b long").distinct().join(compared, ["a", "b"], "left_anti")
    hung = hang_on_smallest(hung.unionAll(_verified(across, documents, points, percent)))

    members = classes.select("same", "size", "id").join(hung.withColumnRenamed("a", "id"), "id", "left") \
        .select("same", "size", F.coalesce("b", "id").alias("component_id"))
    return described.join(members, ["same", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
