"""Language identification by compression with one dictionary per language.

A text compresses best after text of its own language.  Each language's dictionary
is raw sample text; a document's pieces are compressed with every dictionary, and
the smallest total wins.  When the two best totals are too close, the document is
rejected.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from functools import cache

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import TextFunction, each, with_text_columns
from strata.sources.tables import read_table

SAMPLE_DOCUMENTS = 200  # different labelled texts drawn per language; its dictionary takes as many as fit
SAMPLE_CHARS = 1_000  # taken from the start of each
DICTIONARY_BYTES = 32_000
CONTEXT_BYTES = 1_000  # sample text that every piece is compressed together with
PIECE_BYTES = 4_000
LEVEL = 6
MIN_MARGIN = 0.05  # lead over the second-best language, as a share of the best total, below which a document is rejected
UNKNOWN = "und"


_NOT_LETTERS = re.compile(r"[\W\d_]+")


@cache
def _number_signs() -> frozenset[str]:
    """Fractions and other number signs, which are word characters to ``re``."""
    return frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())


def plain_words(text: str) -> str:
    """Lower-cased words with everything but letters turned into single spaces."""
    text = text.lower()
    if not text.isascii() and not _number_signs().isdisjoint(text):
        text = "".join(" " if c in _number_signs() else c for c in text)
    return _NOT_LETTERS.sub(" ", text).strip()


@dataclass(frozen=True)
class LanguageModel:
    """Sample text by language: a dictionary, and a context that is not part of it."""

    samples: dict[str, tuple[bytes, bytes]]

    def classifier(self) -> TextFunction:
        """A function from a text to (language, score, rejected)."""
        options = {"level": LEVEL, "write_content_size": False, "write_dict_id": False}
        coders = {}
        for language, (sample, context) in self.samples.items():
            data = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            coder = zstandard.ZstdCompressor(dict_data=data, **options)
            coders[language] = (coder, context, len(coder.compress(context)))

        def classify(text: str | None) -> tuple[str, float, bool]:
            words = plain_words(text or "")
            if not words or not coders:
                return UNKNOWN, 0.0, True
            data = words.encode("utf-8", "replace")
            sizes = {}
            for language, (coder, context, alone) in coders.items():
                pieces = (data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES))
                sizes[language] = sum(len(coder.compress(context + b" " + piece)) - alone for piece in pieces)
            best = min(sizes, key=lambda language: (sizes[language], language))
            others = [size for language, size in sizes.items() if language != best]
            lead = (min(others) - sizes[best]) / max(sizes[best], 1) if others else 1.0
            score = 1 / (1 + sum(2.0 ** -min(size - sizes[best], 1000) for size in others))
            return best, score, lead < MIN_MARGIN

        return classify


def train(labelled: DataFrame) -> LanguageModel:
    """Make a dictionary for each ``lang`` from a bounded sample of ``text``; rows with a null are left out."""
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.left("text", F.lit(SAMPLE_CHARS)).alias("text")).distinct()
    drawn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    texts: dict[str, list[str]] = {}
    sample = rows.withColumn("_drawn", drawn).filter(F.col("_drawn") <= SAMPLE_DOCUMENTS).collect()
    for row in sorted(sample, key=lambda row: row["_drawn"]):
        texts.setdefault(row["lang"], []).append(row["text"])
    samples = {}
    for language in sorted(texts):
        data = " ".join(dict.fromkeys(plain_words(t) for t in texts[language])).encode("utf-8", "replace")
        context = min(CONTEXT_BYTES, len(data) // 10)
        samples[language] = (data[context : context + DICTIONARY_BYTES], data[:context])
    return LanguageModel(samples)


def identified(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` from the whole ``text``.

    A null text or one without letters gets the language ``und``, a score of 0 and is
    rejected.  All rows and other columns stay.
    """
    return with_text_columns(df, "text", "lang_pred string, score double, rejected boolean", lambda: each(model.classifier()))


def _held_out(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_held_out(F.col("doc_id")), F.lit(False))
    model = train(docs.filter(~held_out))
    found = identified(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
