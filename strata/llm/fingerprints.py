"""Document fingerprints as hash trees over pieces, paragraphs and sections.

A paragraph is a line of text and is cut into pieces of up to eight words (a word of over 64 characters counts as several); eight
paragraphs make a section.  Each node's hash is taken from its children's, so equal
roots mean equal texts, and comparing branches from the top finds an edit.  The
fingerprint is one string::

    root/section:piece.piece,piece.piece/section:piece...

with paragraphs separated by commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE = r"(?:\S{1,64}+\s*+){1,8}+|\s++"
PARAGRAPHS_PER_SECTION = 8


def _hex(value: Column, digits: int) -> Column:
    return F.lower(F.right(F.lpad(F.hex(value), 16, "0"), F.lit(digits)))


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text; null counts as empty."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)

    def paragraph(line: Column) -> Column:
        pieces = F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
        return F.struct(
            F.xxhash64(pieces).alias("node"), F.array_join(F.transform(pieces, lambda h: _hex(h, 8)), ".").alias("pieces")
        )

    def tree(paragraphs: Column) -> Column:
        def section(first: Column) -> Column:
            part = F.slice(paragraphs, first, F.lit(PARAGRAPHS_PER_SECTION))
            node = _hex(F.xxhash64(F.transform(part, lambda p: p["node"])), 16)
            return F.struct(node.alias("node"), F.array_join(F.transform(part, lambda p: p["pieces"]), ",").alias("pieces"))

        return F.transform(F.sequence(F.lit(1), F.size(paragraphs), F.lit(PARAGRAPHS_PER_SECTION)), section)

    def spelled(sections: Column) -> Column:
        root = F.md5(F.array_join(F.transform(sections, lambda s: s["node"]), ""))
        return F.concat(root, F.lit("/"), F.array_join(F.transform(sections, lambda s: F.concat_ws(":", s["node"], s["pieces"])), "/"))

    # Arrays of one element pass each level on, so that it is worked out only once.
    trees = F.transform(F.array(F.transform(lines, paragraph)), tree)
    return F.transform(trees, spelled)[0]


def root(mark: Column) -> Column:
    """The root hash: equal for equal texts only."""
    return F.substring_index(mark, "/", 1)


def _pieces(mark: Column) -> Column:
    return F.array_distinct(F.filter(F.split(mark, "[/:.,]"), lambda part: F.length(part) == 8))


def likeness(left: Column, right: Column) -> Column:
    """Share of pieces that two fingerprints have in common, of the larger one's; 1 for equal texts."""

    def shared(pair: Column) -> Column:
        most = F.greatest(F.size(pair["a"]), F.size(pair["b"]), F.lit(1))
        return F.size(F.array_intersect(pair["a"], pair["b"])) / most

    pairs = F.array(F.struct(_pieces(left).alias("a"), _pieces(right).alias("b")))
    return F.when(root(left) == root(right), F.lit(1.0)).otherwise(F.transform(pairs, shared)[0])


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``right`` that differ from those at the same place in ``left``.

    Sections with equal hashes are passed over as a whole.
    """
    old, new = F.split(left, "/"), F.split(right, "/")

    def section(branch: Column, at: Column) -> Column:
        was = F.split(F.substring_index(F.coalesce(F.get(old, at), F.lit(":")), ":", -1), ",", -1)
        now = F.split(F.substring_index(branch, ":", -1), ",", -1)
        places = F.transform(now, lambda p, i: F.when(~p.eqNullSafe(F.get(was, i)), (at - 1) * PARAGRAPHS_PER_SECTION + i))
        same = branch.eqNullSafe(F.get(old, at))
        return F.when((at == 0) | same, F.array().cast("array<int>")).otherwise(F.filter(places, lambda p: p.isNotNull()))

    return F.flatten(F.transform(new, section))
