"""Finding benchmark passages in documents by multi-pattern search (Wu-Manber).

Texts are compared as lower-case words.  Every window of ten consecutive words of a
benchmark item is a pattern.  For all patterns of about the same length, a table
says how far the search may jump when a block of bytes is seen; only where it says
0 can a pattern end its shortest common length, and a second table gives the
patterns to compare there.  Most of a clean text is jumped over.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import TextFunction, each, with_text_columns
from strata.llm.columns import set_apart
from strata.sources.tables import read_table

WINDOW_WORDS = 10
BLOCK_BYTES = 8
ITEM_CHARS = 4_000_000  # benchmark text that is searched for in one pass over the documents

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def word_bytes(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters and digits, A-Z lower-cased, and all other characters."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class PatternTable:
    """Patterns whose lengths lie within a factor of two, ready for searching."""

    def __init__(self, patterns: list[bytes]):
        self.length = min(map(len, patterns))
        self.block = min(BLOCK_BYTES, max(1, self.length // 2))
        self.step = self.length - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.starts: dict[bytes, list[bytes]] = {}
        for pattern in patterns:
            for end in range(self.block, self.length + 1):
                part = pattern[end - self.block : end]
                self.shifts[part] = min(self.shifts.get(part, self.step), self.length - end)
            self.starts.setdefault(pattern[: self.length], []).append(pattern)

    def found(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Each place in ``text`` where a pattern starts, in order."""
        length, block, step, shifts = self.length, self.block, self.step, self.shifts
        end, last = length, len(text)
        while end <= last:
            jump = shifts.get(text[end - block : end], step)
            if jump:
                end += jump
                continue
            start = end - length
            for pattern in self.starts.get(text[start:end], ()):
                if text.startswith(pattern, start):
                    yield start, pattern
            end += 1


def window_search(items: list[tuple[str, str | None]]) -> TextFunction:
    """A function from a text to its word count, hit word ranges and the items with a window in it."""
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        words = word_bytes(text)
        for i in range(max(1, len(words) - WINDOW_WORDS + 1) if words else 0):
            owners.setdefault(b" " + b" ".join(words[i : i + WINDOW_WORDS]) + b" ", set()).add(item)
    by_length: dict[int, list[bytes]] = {}
    for pattern in owners:
        by_length.setdefault(len(pattern).bit_length(), []).append(pattern)
    tables = [PatternTable(patterns) for patterns in by_length.values()]

    def search(text: str | None) -> tuple[int, list[dict[str, int]], list[str]]:
        words = word_bytes(text)
        line = b" " + b" ".join(words) + b" "
        hits, names = set(), set()
        for table in tables:
            at = word = 0
            for start, pattern in table.found(line):
                word += line.count(b" ", at, start)
                at = start
                hits.add((word, word + pattern.count(b" ") - 1))
                names |= owners[pattern]
        ranges: list[dict[str, int]] = []
        for first, end in sorted(hits):
            if ranges and first <= ranges[-1]["end"]:
                ranges[-1]["end"] = max(end, ranges[-1]["end"])
            else:
                ranges.append({"first": first, "end": end})
        return len(words), ranges, sorted(names)

    return search


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """Benchmark items in blocks of bounded size, so that any number of items can be searched for."""
    block, chars = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").toLocalIterator():
        block.append((row["id"], row["text"]))
        chars += len(row["text"] or "")
        if chars >= ITEM_CHARS:
            yield block
            block, chars = [], 0
    yield block


def _covered(ranges: Column) -> Column:
    """Number of words in the union of word ranges."""
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, part: Column) -> Column:
        fresh = F.greatest(F.lit(0), part["end"] - F.greatest(part["first"], seen["end"]))
        return F.struct(F.greatest(seen["end"], part["end"]).alias("end"), (seen["n"] + fresh).alias("n"))

    return F.aggregate(F.array_sort(ranges), none, add, lambda seen: seen["n"])


def searched(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``hits`` (word ranges inside benchmark windows) and ``items`` found in ``text``.

    An item of fewer than ten words is one window; one without words, like a null
    text, has none.  Null and empty documents have no words and no hits.  All rows
    and other columns stay; existing columns of the three names are replaced.
    """
    return set_apart(df, ["text"], lambda apart: _searched(apart, benchmark))


def _searched(df: DataFrame, benchmark: DataFrame) -> DataFrame:
    out = df.withColumns(
        {"hits": F.array().cast("array<struct<first:bigint,end:bigint>>"), "items": F.array().cast("array<string>")}
    )
    for items in _item_blocks(benchmark):
        part = with_text_columns(
            out,
            "text",
            "n_words bigint, _hits array<struct<first:bigint,end:bigint>>, _items array<string>",
            lambda items=items: each(window_search(items)),
        )
        out = part.withColumns({"hits": F.concat("hits", "_hits"), "items": F.array_union("items", "_items")}).drop("_hits", "_items")
    return out


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in a benchmark window, and the items they come from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = searched(docs, read_table(spark, root, "benchmark")).withColumn("n_hit", _covered(F.col("hits")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
