"""Byte-level BPE encoding and decoding over a whole corpus.

Texts repeat the same words very often.  Every text is split into words, and a chunk
of texts keeps each different word once, with the places where it stands as numbers.
Words of all chunks are shuffled by their hash, so each different word is encoded
once for the whole corpus; the token ids are then joined back to the chunks and put
in place.  Chunks are stored in buckets, so they need no shuffle for that join.
Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from strata.llm.storage import stored_in_buckets
from strata.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are split into words: the pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 4_000_000
WORDS_HELD = 1_000_000  # encoded words that a task remembers at once
BETWEEN = b"\xff"  # between words; UTF-8 never holds this byte

WORDS = ArrayType(StructType([StructField("group", IntegerType()), StructField("words", BinaryType())]))
CHUNK = StructType(
    [StructField("chunk", LongType()), StructField("places", BinaryType()), StructField("order", BinaryType()), StructField("words", WORDS)]
)
WORD_IDS = StructType(
    [StructField("chunk", LongType()), StructField("group", IntegerType()), StructField("sizes", BinaryType()), StructField("ids", BinaryType())]
)
Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Token bytes and their ids from a file with a base64 token and an id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _width(ranks: Ranks) -> str:
    """The narrowest numbers that hold every id."""
    return "<u2" if max(ranks.values(), default=0) <= 0xFFFF else "<u4"


def default_ranks() -> Ranks:
    """The vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@cache
def _stand_ins() -> dict[int, str]:
    """Characters that the tokenizer library and ``regex`` class differently, being built on other Unicode versions.

    Each is mapped to a character that ``regex`` classes as the library does the original.
    """
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    ranks = {bytes([b]): b for b in range(256)}
    changed = {}
    for kind, member in ((r"\p{L}", "a"), (r"\p{N}", "0")):
        own = tiktoken.Encoding("class", pat_str=f"{kind}+", mergeable_ranks=ranks, special_tokens={})
        theirs = set(own.decode_bytes(own.encode_ordinary(every)).decode())
        ours = set(regex.findall(kind, every))
        changed |= {ord(c): "" for c in ours - theirs if ord(c) not in changed}
        changed |= {ord(c): member for c in theirs - ours}
    return changed


def splitter() -> Callable[[str], list[str]]:
    """A function from a text to its words, in order and without gaps."""
    words, changed = regex.compile(PATTERN), _stand_ins()
    odd = frozenset(map(chr, changed))

    def split(text: str) -> list[str]:
        if text.isascii() or odd.isdisjoint(text):
            return words.findall(text)
        return [text[m.start() : m.end()] for m in words.finditer(text.translate(changed))]

    return split


def by_byte(numbers: list[int]) -> bytes:
    """32-bit numbers as all their lowest bytes, then all the next ones and so on, which compresses well."""
    return np.array(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    """Undo :func:`by_byte`."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


class _Numbers(dict[str, int]):
    """Consecutive numbers for words, in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _dealt(numbers: _Numbers, groups: int) -> tuple[list[dict[str, Any]], bytes]:
    """The words of a chunk by group, and their numbers in the same order."""
    dealt: dict[int, list[str]] = {}
    for word in sorted(numbers):  # neighbours that begin alike take less room
        dealt.setdefault(zlib.crc32(word.encode()) % groups, []).append(word)
    pack = zstandard.ZstdCompressor().compress
    listed = [{"group": group, "words": pack(BETWEEN.join(word.encode() for word in dealt[group]))} for group in sorted(dealt)]
    return listed, by_byte([numbers[word] for group in sorted(dealt) for word in dealt[group]])


def _chunks(groups: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn texts into numbers of words; a row of its own, without a text, lists the words of each chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter()
        numbers, chunk, chars = _Numbers(), TaskContext.get().partitionId() << 32, 0

        def dictionary() -> pa.RecordBatch:
            words, order = _dealt(numbers, groups)
            return pa.RecordBatch.from_pylist([{"chunk": chunk, "order": order, "words": words}], schema)

        for batch in batches:
            chunks, places = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                if chars and chars + len(text) > CHUNK_CHARS:
                    yield dictionary()
                    numbers, chunk, chars = _Numbers(), chunk + 1, 0
                chars += len(text)
                chunks.append(chunk)
                places.append(by_byte([numbers[word] for word in split(text)]))
            none = [pa.nulls(len(chunks), schema.field(c).type) for c in ("order", "words")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(chunks), pa.array(places, pa.binary()), *none], schema=schema)
        yield dictionary()

    return run


def _group_encoder(ranks: Ranks) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode the words of groups that several chunks share, each different word once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words are split already, so each is one piece, whatever it holds.
        one = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        width = _width(ranks)
        known: dict[bytes, list[int]] = {}
        pack, unpack = zstandard.ZstdCompressor().compress, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, ids = [], []
            for words in batch.column("words").to_pylist():
                if len(known) > WORDS_HELD:
                    known = {}
                found = [known.get(word) or known.setdefault(word, one.encode_ordinary(word.decode())) for word in unpack(words).split(BETWEEN)]
                sizes.append(pack(by_byte([len(f) for f in found])))
                ids.append(pack(np.array([i for f in found for i in f], width).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), batch.column("group"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())], list(WORD_IDS.names))

    return run


def _bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def gathered(values: np.ndarray, bounds: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``wanted`` of ``values``, one after another, and the length of each."""
    sizes = np.diff(bounds)[wanted]
    ends = np.cumsum(sizes)
    return values[np.repeat(bounds[:-1][wanted] - ends + sizes, sizes) + np.arange(sizes.sum())], sizes


def encoded(df: DataFrame, ranks: Ranks, text_column: str = "text", name: str = "ids") -> DataFrame:
    """Replace the text of every row by its token ids, an array in the column ``name``.

    There are no special tokens, null and empty texts give empty arrays, and
    :func:`decoded` gives any text back.  All other columns pass through; one called
    ``name`` is replaced.  Rows may repeat.
    """
    others = [c for c in df.columns if c not in (text_column, name)]
    packed = df.select(F.struct(F.lit(True).alias("_"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("row"), F.col(text_column).alias("text"))
    groups = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = StructField("row", packed.schema["row"].dataType)
    split = StructType([row, *CHUNK.fields])
    texts = stored_in_buckets(packed.mapInArrow(_chunks(groups, to_arrow_schema(split)), split), "tokens", "chunk", groups)

    words = texts.filter("words IS NOT NULL").select("chunk", F.inline("words"))
    ids = words.repartition(groups, "group").mapInArrow(_group_encoder(ranks), WORD_IDS).withColumnRenamed("chunk", "of_chunk")
    result = StructType([row, StructField("ids", ArrayType(IntegerType()))])
    fields, width = to_arrow_schema(result), _width(ranks)

    def place(texts: pa.Table, known: pa.Table) -> pa.Table:
        known, unpack = known.sort_by("group"), zstandard.ZstdDecompressor().decompress
        by_group = np.concatenate([np.array([], "<u4"), *(from_bytes(unpack(part)) for part in known.column("sizes").to_pylist())])
        every = np.frombuffer(b"".join(map(unpack, known.column("ids").to_pylist())), width)
        order = from_bytes(b"".join(texts.column("order").drop_null().to_pylist()))
        at = np.empty(len(order), np.int64)
        at[order] = np.arange(len(order))
        texts = texts.filter(pc.is_valid(texts.column("places")))
        places = [from_bytes(p) for p in texts.column("places").to_pylist()]
        ids, sizes = gathered(every, _bounds(by_group), at[np.concatenate([*places, np.array([], "<u4")])])
        lists = pa.ListArray.from_arrays(pa.array(_bounds(sizes)[_bounds([len(p) for p in places])], pa.int32()), pa.array(ids, pa.int32()))
        return pa.Table.from_arrays([texts.column("row"), lists], schema=fields)

    placed = texts.select("row", "chunk", "places", "order").groupBy("chunk").cogroup(ids.groupBy("of_chunk")).applyInArrow(place, result)
    return placed.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(others)], F.col("ids").alias(name))


def decoded(ids: Column, ranks: Ranks) -> Column:
    """The bytes that arrays of token ids stand for; null for a null array."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("token ids must run from 0 without gaps")
    table, bounds = np.frombuffer(b"".join(tokens), np.uint8), _bounds([len(t) for t in tokens])

    @F.arrow_udf(BinaryType())
    def text_bytes(column: pa.Array) -> pa.Array:
        texts = (gathered(table, bounds, x.values.to_numpy())[0].tobytes() if x.is_valid else None for x in column)
        return pa.array(texts, pa.binary())

    return text_bytes(ids)


@F.arrow_udf(StringType())
def ids_sha256(column: pa.Array) -> pa.Array:
    """SHA-256 in hex over the ids as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in column], pa.string())


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of the token ids of every document, and of the bytes they decode to."""
    ranks = default_ranks()
    docs = encoded(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
