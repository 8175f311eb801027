"""Removing long repeated strings from a corpus by prefix-free parsing.

A rolling hash picks trigger positions that depend on a few bytes only, so equal
strings are cut into equal phrases wherever they stand.  What is known of the
dictionary of phrases settles most of the text:

* a phrase that occurs once makes every string around it unique;
* a phrase whose occurrences all have the same surroundings makes every string of
  the wanted length around it repeated.

Only strings that hold neither kind are compared one by one, by their hashes.
Documents travel in compressed blocks; for every block and hash range, one row of
packed hashes asks how often they occur, and one row of packed answers comes back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_dir
from strata.sources.tables import read_table

LENGTH = 200  # bytes of a string that counts as repeated
TRIGGER_BYTES = 12
TRIGGER_BITS = 5  # one position in 32 is a trigger
BLOCK_BYTES_PER_RANGE = 8_000
MOST_BLOCK_BYTES = 8_000_000  # a longer document is a block of its own

_BASE = 0x5851F42D4C957F2D  # odd, so its powers can be divided out again
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
UNIQUE, REPEATED, MIXED = 0, 1, 2

Table = pa.Table
Batches = Iterator[pa.RecordBatch]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for factor in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Block:
    """Documents side by side in one byte array; no string reaches over a document's end."""

    def __init__(self, data: bytes, lengths: np.ndarray):
        self.codes = np.frombuffer(data, dtype=np.uint8)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        powers, self._inverse = _powers(1 << max(20, len(data).bit_length()))
        terms = (self.codes.astype(np.uint64) + np.uint64(1)) * powers[: len(data)]
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        self._owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each string from a start to an end."""
        return _mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def whole(self, length: int) -> np.ndarray:
        """Whether the string of ``length`` that starts at each position ends in the same document."""
        if len(self.codes) < length:
            return np.zeros(0, dtype=bool)
        return self._owner[: len(self.codes) - length + 1] == self._owner[length - 1 :]

    @cached_property
    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the phrases that fit into a string of the wanted length."""
        inside = self.whole(TRIGGER_BYTES)
        at = np.arange(len(inside))
        triggers = at[inside & (self.hashes(at, at + TRIGGER_BYTES) * _SPREAD >> np.uint64(64 - TRIGGER_BITS) == 0)]
        starts, ends = triggers[:-1], triggers[1:] + TRIGGER_BYTES
        fits = (ends - starts <= LENGTH) & (self._owner[starts] == self._owner[triggers[1:]])
        return starts[fits], ends[fits]

    @cached_property
    def dictionary(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct phrase hashes, a hash of each one's surroundings, its state here, and each phrase's entry."""
        starts, ends = self.phrases
        spare = LENGTH - (ends - starts)
        owner = self._owner[starts]
        left, right = np.maximum(starts - spare, self.starts[owner]), np.minimum(ends + spare, self.ends[owner])
        room = ((starts - left) * LENGTH + right - ends).astype(np.uint64)
        around = _mixed(self.hashes(left, right) + room * _SPREAD)
        names, first, entry, count = np.unique(
            self.hashes(starts, ends), return_index=True, return_inverse=True, return_counts=True
        )
        state = np.where(count > 1, REPEATED, UNIQUE).astype(np.uint8)
        state[entry[around != around[first][entry]]] = MIXED
        return names, around[first], state, entry

    def decided(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of strings known to be repeated, and of those still to be compared."""
        starts, ends = self.phrases
        found = self.whole(LENGTH)
        known = []
        for state in (UNIQUE, REPEATED):
            part = states[self.dictionary[3]] == state
            steps = np.zeros(len(found) + 1, dtype=np.int32)
            np.add.at(steps, np.clip(ends[part] - LENGTH, 0, len(found)), 1)
            np.add.at(steps, np.clip(starts[part] + 1, 0, len(found)), -1)
            known.append(np.cumsum(steps[:-1]) > 0)
        unique, repeated = known
        return np.flatnonzero(found & ~unique & repeated), np.flatnonzero(found & ~unique & ~repeated)

    def covered(self, starts: np.ndarray) -> np.ndarray:
        """Whether each byte lies in a string of the wanted length from one of the starts."""
        steps = np.zeros(len(self.codes) + 1, dtype=np.int32)
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + LENGTH, -1)
        return np.cumsum(steps[:-1]) > 0


def _unpacked(row: dict) -> Block:
    return Block(zstandard.decompress(row["data"]), np.asarray(row["lengths"], dtype=np.int64))


def _blocks(size: int) -> Callable[[Batches], Batches]:
    """Pack documents into numbered blocks of about ``size`` bytes."""

    def pack(batches: Batches) -> Batches:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            ids, texts, held = [], [], 0
            last = batch.num_rows - 1
            for i, (key, text) in enumerate(zip(batch.column(0), batch.column(1))):
                ids.append(key.as_py())
                texts.append((text.as_py() or "").encode("utf-8", "replace"))
                held += len(texts[-1])
                if held >= size or i == last:
                    row = {"block": number, "ids": ids, "lengths": [len(t) for t in texts], "data": zstandard.compress(b"".join(texts), 3)}
                    yield pa.RecordBatch.from_pylist([row], _BLOCK)
                    number += 1
                    ids, texts, held = [], [], 0

    return pack


_BLOCK = pa.schema({"block": pa.int64(), "ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "data": pa.binary()})
_BLOCK_DDL = "block bigint, ids array<bigint>, lengths array<bigint>, data binary"
_QUESTION = pa.schema({"range": pa.int32(), "block": pa.int64(), "packed": pa.binary()})
_ANSWER = pa.schema({"range": pa.int32(), "block": pa.int64(), "answer": pa.binary()})


def _questions(block: int, records: np.ndarray, ranges: int) -> pa.RecordBatch:
    """One row for each hash range with records; they are sorted by hash."""
    place = (records["hash"] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    used, first = np.unique(place, return_index=True)
    parts = np.split(records, first[1:]) if len(used) else []
    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), pa.array([block] * len(used), pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())],
        schema=_QUESTION,
    )


@dataclass(frozen=True)
class Question:
    """What is asked about hashes: the packed record, and how all records of a range are answered."""

    record: np.dtype
    answer: Callable[[np.ndarray], np.ndarray]

    def replies(self, asked: Table) -> Table:
        parts = [np.frombuffer(p.as_py(), dtype=self.record) for p in asked["packed"]]
        answers = np.split(self.answer(np.concatenate(parts)), np.cumsum([len(p) for p in parts])[:-1])
        packed = pa.array([zstandard.compress(a.astype(np.uint8).tobytes(), 1) for a in answers], pa.binary())
        return pa.Table.from_arrays([asked["range"], asked["block"], packed], schema=_ANSWER)


def _phrase_states(rows: np.ndarray) -> np.ndarray:
    """State of each phrase over all blocks."""
    _, first, entry, count = np.unique(rows["hash"], return_index=True, return_inverse=True, return_counts=True)
    state = np.where(count > 1, REPEATED, UNIQUE).astype(np.uint8)
    np.maximum.at(state, entry, rows["state"])
    state[entry[rows["around"] != rows["around"][first][entry]]] = MIXED
    return state[entry]


def _seen_elsewhere(rows: np.ndarray) -> np.ndarray:
    _, entry, count = np.unique(rows["hash"], return_inverse=True, return_counts=True)
    return count[entry] > 1


PHRASES = Question(np.dtype([("hash", "<u8"), ("around", "<u8"), ("state", "u1")]), _phrase_states)
STRINGS = Question(np.dtype([("hash", "<u8")]), _seen_elsewhere)


def _answered(question: Question, asked: DataFrame, name: str) -> DataFrame:
    """Answers by block, in the order of the hashes."""
    replies = asked.groupBy("range").applyInArrow(lambda rows: question.replies(rows), "range int, block bigint, answer binary")
    ordered = F.sort_array(F.collect_list(F.struct("range", "answer")))
    return replies.groupBy("block").agg(F.transform(ordered, lambda r: r["answer"]).alias(name))


def _joined_answers(answers: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, answers or [])), dtype=np.uint8)


def _ask_phrases(ranges: int) -> Callable[[Batches], Batches]:
    def ask(batches: Batches) -> Batches:
        for row in _rows(batches):
            names, around, state, _ = _unpacked(row).dictionary
            records = np.empty(len(names), PHRASES.record)
            records["hash"], records["around"], records["state"] = names, around, state
            yield _questions(row["block"], records, ranges)

    return ask


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _ask_strings(ranges: int) -> Callable[[Batches], Batches]:
    def ask(batches: Batches) -> Batches:
        for row in _rows(batches):
            block = _unpacked(row)
            _, open_starts = block.decided(_joined_answers(row["states"]))
            records = np.unique(block.hashes(open_starts, open_starts + LENGTH)).view(STRINGS.record)
            yield _questions(row["block"], records, ranges)

    return ask


_RESULT = pa.schema({"doc_id": pa.int64(), "kept": pa.binary(), "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))})


def _remove(batches: Batches) -> Batches:
    """The bytes that stay of each document, and the ranges that go."""
    for row in _rows(batches):
        block = _unpacked(row)
        known, open_starts = block.decided(_joined_answers(row["states"]))
        _, entry, count = np.unique(block.hashes(open_starts, open_starts + LENGTH), return_inverse=True, return_counts=True)
        repeated = (count > 1) | (_joined_answers(row["elsewhere"]) > 0)
        gone = block.covered(np.concatenate((known, open_starts[repeated[entry]])))
        out = []
        for key, start, end in zip(row["ids"], block.starts, block.ends):
            own = gone[start:end]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0]))))
            spans = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            out.append({"doc_id": key, "kept": block.codes[start:end][~own].tobytes(), "removed": spans})
        yield pa.RecordBatch.from_pylist(out, _RESULT)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``kept`` UTF-8 bytes and the ``removed`` byte ranges of each document.

    A byte goes if it lies in a string of 200 bytes that starts anywhere else too, in
    the same document or another; strings are judged on the whole input.  Null texts
    are empty.  Repeated rows remove each other's strings like other copies.  Only
    ``doc_id`` and ``text`` are read.  A document must fit in a task's memory some
    fifty times.  Strings count as equal if their 64-bit hashes are.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = run_dir(spark, "repeated_strings")
    size = min(MOST_BLOCK_BYTES, max(1_000_000, ranges * BLOCK_BYTES_PER_RANGE))
    docs.select("doc_id", "text").mapInArrow(_blocks(size), _BLOCK_DDL).write.parquet(f"{path}/blocks", compression="none")
    blocks = spark.read.parquet(f"{path}/blocks")
    asked = "range int, block bigint, packed binary"
    states = _answered(PHRASES, blocks.mapInArrow(_ask_phrases(ranges), asked), "states")
    states.write.parquet(f"{path}/states")
    known = blocks.join(spark.read.parquet(f"{path}/states"), "block", "left")
    elsewhere = _answered(STRINGS, known.mapInArrow(_ask_strings(ranges), asked), "elsewhere")
    whole = known.join(elsewhere, "block", "left")
    return whole.mapInArrow(_remove, "doc_id bigint, kept binary, removed array<struct<start:bigint,end:bigint>>")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated text, and a digest of the rest."""
    sizes = F.transform("removed", lambda r: r["end"] - r["start"])
    removed = F.aggregate(sizes, F.lit(0).cast("long"), lambda n, size: n + size)
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
