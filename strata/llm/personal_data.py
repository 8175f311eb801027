"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in text.

Fixed patterns with checks find what is written in the usual way.  A character
tagger, trained on labelled spans, adds what is written otherwise, such as a phone
number without its plus sign.  Each addition must pass its kind's own check, and what
a check has dropped is not added again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.batches import TextsFunction, with_text_columns
from strata.llm.tagger import Tagger, codes_of, label_texts
from strata.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 4_000  # documents that training windows come from
SAMPLE_CHARS = 4_000  # of each
WINDOWS = 4_000  # training windows
WINDOW_CHARS = 96

Span = tuple[int, int, str]  # start, end, kind

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[0-9]+")
# How an addition may look: an address with "@" or spelled with "at" and "dot", and grouped digits.
_ADDRESS = re.compile(r"[\w.%+-]+(?: ?@ ?[\w-]+(?: ?\. ?[\w-]+)+| at [\w-]+(?: dot [\w-]+)+)")
_GROUPED = re.compile(r"[(]?[0-9][0-9 ()./-]*[0-9]")


def _digits(text: str) -> str:
    return "".join(_NUMBERS.findall(text))


def is_address(text: str) -> bool:
    """Whether all four numbers of an IP address are at most 255."""
    numbers = [n.lstrip("0") for n in _NUMBERS.findall(text)]
    return len(numbers) == 4 and all(len(n) <= 3 and int(n or 0) <= 255 for n in numbers)


def is_card(text: str) -> bool:
    """Whether a text has 14 to 19 digits and the last one is the right check digit (Luhn)."""
    digits = [int(d) for d in _digits(text)]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def is_phone(text: str) -> bool:
    """Whether a text has 10 to 15 digits."""
    return 10 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from their ``@`` so that long runs of letters are passed once."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at)
        if start < at and domain:
            last = domain.end()
            yield start, last, "email"
        at = text.find("@", at + 1)


def matches(text: str) -> tuple[list[Span], list[Span]]:
    """What the patterns find, by start: spans that pass their check, and those that don't."""
    good, bad = list(_emails(text)), []
    for kind, pattern, check in (("ip", _IP, is_address), ("card", _CARD, is_card), ("phone", _PHONE, is_phone)):
        for m in pattern.finditer(text):
            (good if check(m[0]) else bad).append((m.start(), m.end(), kind))
    return sorted(good, key=_place), bad


def _place(span: Span) -> tuple[int, int]:
    return span[0], KINDS.index(span[2])


def additions(text: str, labels: np.ndarray, good: list[Span], bad: list[Span]) -> list[Span]:
    """Spans that only the tagger sees: they pass their check, and no pattern has judged that place."""
    edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
    found = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if not labels[start]:
            continue
        kind = KINDS[labels[start] - 1]
        part = text[start:end]
        start += len(part) - len(part.lstrip(" .,;:"))
        part = part.strip(" .,;:")
        looks = _ADDRESS.fullmatch(part) if kind == "email" else _GROUPED.fullmatch(part)
        right = looks and {"email": bool, "ip": is_address, "card": is_card, "phone": is_phone}[kind](part)
        judged = good + [b for b in bad if b[2] == kind]
        if right and all(b <= start or a >= start + len(part) for a, b, _ in judged):
            found.append((start, start + len(part), kind))
    return found


def _otherwise(part: str, kind: str) -> str:
    """The same data written in a way that the patterns miss."""
    if kind == "email":
        name, _, domain = part.partition("@")
        return f"{name} at {domain.replace('.', ' dot ')}"
    return re.sub(r"^\+[0-9]{1,3}[ -]?", "", part) if kind == "phone" else part


def training_windows(labelled: list[tuple[str, list[Span]]], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Codes and labels (characters x windows) around labelled spans, and as many from anywhere.

    Half of the spans are rewritten in a way that the patterns miss.
    """
    rng = np.random.default_rng(seed)
    codes, labels = [], []

    def add(text: str, marks: np.ndarray) -> None:
        codes.append(codes_of(text[:WINDOW_CHARS].ljust(WINDOW_CHARS)))
        labels.append(np.pad(marks[:WINDOW_CHARS], (0, max(0, WINDOW_CHARS - len(marks)))))

    for text, spans in labelled:
        marks = np.zeros(len(text), dtype=np.uint8)
        for start, end, kind in spans:
            marks[start:end] = KINDS.index(kind) + 1
        for start, end, kind in spans:
            first = max(0, start - int(rng.integers(0, WINDOW_CHARS // 2)))
            new = _otherwise(text[start:end], kind) if rng.random() < 0.5 else text[start:end]
            own = np.full(len(new), KINDS.index(kind) + 1, dtype=np.uint8)
            after = slice(end, end + WINDOW_CHARS)
            add(text[first:start] + new + text[after], np.concatenate((marks[first:start], own, marks[after])))
        for _ in range(max(1, len(spans))):
            first = int(rng.integers(0, max(1, len(text) - WINDOW_CHARS)))
            add(text[first:], marks[first : first + WINDOW_CHARS])
    chosen = rng.permutation(len(codes))[:WINDOWS]
    empty = np.zeros((WINDOW_CHARS, 0), dtype=np.uint8)
    return (np.array(codes)[chosen].T, np.array(labels)[chosen].T) if codes else (empty, empty)


def train(labelled: list[tuple[str, list[Span]]], turns: int = 300) -> Tagger | None:
    """A tagger for labelled spans; none without any text."""
    codes, labels = training_windows(labelled)
    if not codes.size:
        return None
    tagger = Tagger.fresh(len(KINDS) + 1)
    tagger.fit(codes, labels, turns=turns, batch=32)
    return tagger


def sample(docs: DataFrame) -> list[tuple[str, list[Span]]]:
    """Texts from a bounded sample of documents, labelled by the patterns."""
    texts = docs.filter("text IS NOT NULL").select(F.left("text", F.lit(SAMPLE_CHARS)).alias("text"), F.xxhash64("text").alias("drawn"))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, texts.count()))
    drawn = texts.filter((F.col("drawn") / 2.0**64 + 0.5) <= share).dropDuplicates(["drawn"]).limit(SAMPLE_DOCUMENTS).collect()
    return [(r["text"], matches(r["text"])[0]) for r in sorted(drawn, key=lambda r: r["drawn"])]


def _finder(tagger: Tagger | None) -> TextsFunction:
    def find(texts: list[str | None]) -> list[tuple]:
        whole = [t or "" for t in texts]
        tags = label_texts(tagger, whole) if tagger else [np.zeros(len(t), np.uint8) for t in whole]
        rows = []
        for text, labels in zip(whole, tags):
            good, bad = matches(text)
            spans = [(s, True) for s in good] + [(s, False) for s in (additions(text, labels, good, bad) if labels.any() else [])]
            spans.sort(key=lambda s: _place(s[0]))
            rows.append(([{"kind": k, "start": a, "end": b, "by_pattern": known} for (a, b, k), known in spans],))
        return rows

    return find


def found(df: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add ``personal``: spans in the whole ``text`` by start, in characters, end exclusive.

    ``by_pattern`` tells whether a pattern or only the tagger found a span.  A null or
    empty text has no spans.  All rows and other columns stay.
    """
    schema = "personal array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>"
    return with_text_columns(df, "text", schema, lambda: _finder(tagger))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    spans = found(docs, train(sample(docs)))
    kinds = F.transform("personal", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("personal", lambda s: s["by_pattern"])
    return spans.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("personal")).alias("spans"))
