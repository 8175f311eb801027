"""Groups of near-duplicate documents by weighted MinHash signatures (BagMinHash).

A document is the multiset of its five-word shingles.  Each shingle owns Poisson
processes over dyadic intervals of weight; a point counts for a document if its
weight level lies below the shingle's number of occurrences.  The earliest point of
each signature component is then the same in two documents with a probability equal
to their weighted Jaccard similarity.  Documents that agree in a whole band of
components are compared exactly, by the overlap of their multisets, and links of 0.8
or more make up the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import rows_kept, set_apart
from strata.llm.decontamination import word_bytes
from strata.llm.graph import components
from strata.llm.storage import stored
from strata.session import materialize
from strata.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 30, 5  # a pair at the threshold shares no band once in 150,000 times
SLICE_WORDS = 200_000  # words of a long text that are hashed at once
BATCH_SHINGLES = 200_000  # shingles whose processes run side by side
CELLS = 1 << 20  # cells that count in how many texts a shingle occurs; they bound what each task is sent

_COMPONENTS = BANDS * ROWS
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D  # odd, so its powers can be divided out again

Bag = tuple[np.ndarray, np.ndarray]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _shingles(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash for each run of ``width`` words."""
    codes = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    ends = np.flatnonzero(codes == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    powers, inverse = _powers(1 << max(16, int(len(codes)).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers[: len(codes)], dtype=np.uint64)))
    return _mixed((sums[ends[width - 1 :]] - sums[starts]) * inverse[starts])


def bag(text: str | None) -> Bag:
    """Distinct shingles of a text and how often each occurs; a short text is one shingle."""
    words = word_bytes(text)
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    width = min(SHINGLE_WORDS, len(words))
    parts = [_shingles(words[i : i + SLICE_WORDS + width - 1], width) for i in range(0, len(words) - width + 1, SLICE_WORDS)]
    return np.unique(np.concatenate(parts), return_counts=True)


def similarity(left: Bag, right: Bag) -> float:
    """Weighted Jaccard similarity: shared occurrences over all occurrences."""
    _, at, to = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(left[1][at], right[1][to]).sum())
    whole = int(left[1].sum() + right[1].sum()) - shared
    return shared / whole if whole else 0.0


def signatures(bags: list[Bag], reach: float = 3.0) -> np.ndarray:
    """Signatures of bags that are not empty, one row each.

    Only points before a time that most likely fills every component are made; a
    bag with an empty component starts again with twice as many.
    """
    weights = np.concatenate([b[1] for b in bags])
    values = np.concatenate([b[0] for b in bags])
    owner = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    until = _COMPONENTS * (np.log(_COMPONENTS) + reach) / np.bincount(owner, weights)
    best = np.full(len(bags) * _COMPONENTS, np.inf)
    points = []
    low, width = 0, 1
    while True:
        part = np.flatnonzero(weights > low)
        if not len(part):
            break
        seed, own, weight = _mixed(values[part] + np.uint64(low * int(_STEP) % 2**64)), owner[part], weights[part]
        time = np.zeros(len(part))
        while len(seed):
            seed = _mixed(seed + _STEP)
            time = time - np.log(((seed >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / width
            on = time < until[own]
            seed, own, weight, time = seed[on], own[on], weight[on], time[on]
            mark = _mixed(seed ^ _STEP)
            level = low + ((mark >> np.uint64(32)) % np.uint64(width)).astype(np.int64)
            counts = level < weight
            place = own[counts] * _COMPONENTS + (mark[counts] % np.uint64(_COMPONENTS)).astype(np.int64)
            np.minimum.at(best, place, time[counts])
            points.append((place, time[counts], mark[counts]))
        low, width = low + width, max(1, low + width)
    out = np.zeros(len(best), dtype=np.uint64)
    for place, time, mark in points:
        first = time == best[place]
        out[place[first]] = mark[first]
    out = out.reshape(len(bags), _COMPONENTS)
    short = np.flatnonzero(np.isinf(best).reshape(out.shape).any(axis=1))
    if len(short):
        out[short] = signatures([bags[i] for i in short], 2 * reach)
    return out


def band_hashes(bags: list[Bag]) -> np.ndarray:
    """One hash for each band of each bag's signature."""
    rows = signatures(bags).reshape(len(bags), BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(bags), BANDS))
    for i in range(ROWS):
        out = _mixed(out * _STEP + rows[:, :, i])
    return out.view(np.int64)


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def banded(keys: list[int], bags: list[Bag]) -> pa.RecordBatch:
        bands = band_hashes(bags)
        lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), lists], ["key", "bands"])

    for batch in batches:
        keys, bags, size = [], [], 0
        for key, text in zip(batch.column("key"), batch.column("text")):
            found = bag(text.as_py())
            if len(found[0]):
                keys.append(key.as_py())
                bags.append(found)
                size += len(found[0])
            if size >= BATCH_SHINGLES:
                yield banded(keys, bags)
                keys, bags, size = [], [], 0
        if keys:
            yield banded(keys, bags)


def _verified_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bag_of = lru_cache(maxsize=64)(bag)
    for batch in batches:
        near = [similarity(bag_of(a.as_py()), bag_of(b.as_py())) >= SIMILARITY for a, b in zip(batch["text_a"], batch["text_b"])]
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def _occurrences(found: Bag) -> np.ndarray:
    """One hash for each occurrence of a shingle, so that equal counts overlap like sets."""
    values, counts = found
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return _mixed(np.repeat(values, counts) + nth.astype(np.uint64) * _STEP)


def _cells(marks: np.ndarray) -> np.ndarray:
    return (marks % np.uint64(CELLS)).astype(np.int64)


def _cell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(CELLS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(totals, _cells(_occurrences(bag(text.as_py()))), 1)
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["cell", "n"])


def leading(found: Bag, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a text and their places, as far as a similar text must share one.

    ``spread`` counts texts by cell.  Shingles that occur in this text only keep their place
    but are left out.
    """
    marks = _occurrences(found)
    texts = spread[_cells(marks)]
    marks = marks[np.lexsort((marks, texts))]
    places = np.arange(int(len(marks) * (1 - SIMILARITY) + 1e-6) + 1)[: len(marks)]
    places = places[spread[_cells(marks[places])] > 1]
    return marks[places], places


def _text_key(text: Column) -> Column:
    return F.xxhash64(text)


def _spread(df: DataFrame, column: str) -> DataFrame:
    """Rows over all shuffle partitions: they are few bytes but much work, so small ones must not be merged."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of keys whose texts are similar enough."""
    both = _spread(pairs, "a").join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_verified_batches, "a bigint, b bigint")


def _bucket_members(docs: DataFrame) -> DataFrame:
    """Texts that share a band with others: ``key``, ``band``, and ``mates``, the size of all its buckets."""
    banded = docs.select("key", "text").mapInArrow(_band_batches, "key bigint, bands array<bigint>")
    buckets = stored(banded.select("key", F.explode("bands").alias("band")).distinct(), "near_duplicates")
    shared = materialize(buckets.join(buckets.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band"))
    return materialize(shared.join(shared.groupBy("key").agg(F.sum("n").alias("mates")), "key").select("key", "band", "mates"))


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each key among the members."""
    copies = docs.groupBy("key").agg(F.min("doc_id").alias("_doc_id")).withColumnRenamed("key", "_key")
    wanted = copies.join(members.select(F.col("key").alias("_key")).distinct(), "_key", "left_semi")
    chosen = docs.join(wanted, (F.col("key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left_semi")
    return stored(_spread(chosen.select("key", "text"), "key"), "near_duplicates")


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``key`` and ``root`` of members of buckets that hold several groups; the leaders settled buckets of two."""
    named = members.select("key", "band").join(roots.withColumnRenamed("node", "key"), "key", "left")
    named = named.withColumn("root", F.coalesce("root", "key"))
    whole = named.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    split = whole.filter("low < high AND n > 2").select("band")
    return materialize(named.join(split, "band", "left_semi").select("key", "root").distinct())


def _leading_shingles(texts: DataFrame) -> DataFrame:
    """``mark`` and ``place`` of the leading shingles of texts of ``size`` shingles, with ``key`` and ``root``."""
    counted = texts.select("text").mapInArrow(_cell_batches, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = counted.toArrow()  # at most CELLS rows
    spread = np.zeros(CELLS, np.int32)
    spread[cells["cell"].to_numpy()] = np.minimum(cells["n"].to_numpy(), 2**31 - 1)
    shared = texts.sparkSession.sparkContext.broadcast(spread)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, root, text in zip(batch["key"], batch["root"], batch["text"]):
                found = bag(text.as_py())
                marks, places = leading(found, shared.value)
                same = [np.full(len(marks), value, np.int64) for value in (key.as_py(), root.as_py(), found[1].sum())]
                columns = [*same, marks.view(np.int64), places]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "root", "size", "mark", "place"])

    schema = "key bigint, root bigint, size bigint, mark bigint, place bigint"
    return stored(texts.select("key", "root", "text").mapInArrow(run, schema), "near_duplicates")


def _possible_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of texts of different roots, among them every pair that is similar enough.

    Similar texts share so many shingles that, sorted from rare to common, the first
    shared one comes early in both.  A shingle's commonest root never meets itself.
    """
    marks = _leading_shingles(texts)
    by_root = marks.groupBy("mark", "root").agg(F.count("*").alias("n"))
    split = by_root.groupBy("mark").agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("roots"))
    marks = marks.join(split.filter("roots > 1").select("mark", "main"), "mark").withColumn("other", F.col("root") != F.col("main"))
    needed = SIMILARITY / (1 + SIMILARITY)  # shared shingles, as a part of both sizes
    left = marks.filter(F.col("size") - F.col("place") >= 2 * needed * F.col("size") - 1e-6)
    left = left.select("mark", F.col("other").alias("meets_all"), *[F.col(c).alias(f"{c}_a") for c in ("key", "root", "size", "place")])
    sides = F.when(F.col("other"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    right = marks.select("mark", F.explode(sides).alias("meets_all"), "key", "root", "size", "place")
    rest = F.least(F.col("size_a") - F.col("place_a"), F.col("size") - F.col("place"))
    near = (rest >= needed * (F.col("size_a") + F.col("size")) - 1e-6) & (F.col("root_a") != F.col("root"))
    ordered = F.struct("size_a", "key_a") < F.struct(F.col("size").alias("size_a"), F.col("key").alias("key_a"))
    met = left.join(right, (left["mark"] == right["mark"]) & (left["meets_all"] == right["meets_all"]) & near & ordered)
    return met.select(F.least("key_a", "key").alias("a"), F.greatest("key_a", "key").alias("b")).distinct()


def near_groups(docs: DataFrame) -> DataFrame:
    """``node`` and ``root`` for the keys of texts that have near duplicates.

    ``docs`` has ``doc_id``, ``text`` and the text's ``key``.  All pairs of a large
    bucket would be too many.  Each member is first compared with its bucket's two
    leaders: the one with the most bucket mates, which stands in the middle of a group,
    and one drawn by hash for each band.  Where a bucket still holds several groups, its
    members are compared with all those of other groups that share one of their rarest
    shingles early enough for the pair to be similar.  So no link between groups is lost.
    """
    members = _bucket_members(docs)
    texts = _texts_of(docs, members)
    central, drawn = F.max(F.struct("mates", "key")), F.min(F.struct(F.xxhash64("band", "key"), "key"))
    leaders = members.groupBy("band").agg(F.array(central["key"], drawn["key"]).alias("leaders"))
    pairs = members.join(leaders.select("band", F.explode("leaders").alias("leader")), "band").filter("key <> leader")
    pairs = pairs.select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct()
    roots = components(_compared(pairs, texts))
    opened = _open_members(members, roots)
    if opened.isEmpty():
        return roots
    found = materialize(_compared(_possible_pairs(texts.join(opened, "key")), texts))
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found))


def grouped(docs: DataFrame) -> DataFrame:
    """Add ``class_id`` to rows of ``doc_id`` and ``text``: the smallest id of the row's group.

    Equal texts are always in one group, except that documents without any word (null
    and empty ones too) stand alone.  Other columns pass through; rows with a null id
    can share a group, whose class is the smallest id that is not null.
    """
    return set_apart(docs, ["doc_id", "text"], _grouped)


def _grouped(docs: DataFrame) -> DataFrame:
    worded = F.coalesce(F.col("text"), F.lit("")).rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")
    keyed = docs.withColumn("key", F.when(worded, _text_key(F.col("text"))))
    known = keyed.filter("key IS NOT NULL").select("doc_id", "text", "key")
    roots = near_groups(known).withColumnRenamed("node", "key")
    ids = known.groupBy("key").agg(F.min("doc_id").alias("first_id")).join(roots, "key", "left")
    ids = ids.withColumn("root", F.coalesce("root", "key"))
    classes = ids.groupBy("root").agg(F.min("first_id").alias("class_id"))
    labels = materialize(ids.join(classes, "root").select(F.col("key").alias("_key"), "class_id"))
    named = keyed.join(labels, F.col("key") == F.col("_key"), "left").drop("_key")
    return named.withColumn("class_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))).drop("key")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each group: the one with the smallest ``doc_id``, and only one of repeated rows.

    Rows that share an id but not a text are all kept if that id is their group's
    smallest.  A row with a null id is kept only if no row of its group has one.
    """

    def single(apart: DataFrame) -> DataFrame:
        named = grouped(apart).withColumn("_key", F.coalesce(_text_key(F.col("text")), F.lit(0)))
        return named.filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).dropDuplicates(["doc_id", "_key"])

    return rows_kept(docs, ["doc_id", "text"], single)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return grouped(docs).select("doc_id", "class_id")
