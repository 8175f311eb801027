"""Text expressions: handles, white-space tokens, stop words and word tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of two or more Unicode word characters (letters, digits, underscore,
# accented letters).  (?U) makes \w Unicode-aware in Java regular expressions.
WORD_TOKEN = r"(?U)\w\w+"
HANDLE = r"(?U)@\w+"


def word_tokens(text: Column) -> Column:
    """Lower-cased word tokens of two or more characters, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_TOKEN), 0)


def strip_handles_and_stopwords(text: Column, stop_words: Iterable[str]) -> Column:
    """Remove @handles, split on white space, drop stop words (case-insensitive), join with spaces."""
    words = sorted({w.lower() for w in stop_words})
    no_handles = F.regexp_replace(text, HANDLE, "")
    pieces = F.split(no_handles, r"\s+", -1)
    kept = F.filter(pieces, lambda t: (t != F.lit("")) & ~F.lower(t).isin(*words)) if words else F.filter(
        pieces, lambda t: t != F.lit("")
    )
    return F.when(text.isNotNull(), F.array_join(kept, " "))
