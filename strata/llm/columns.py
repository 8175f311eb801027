"""Keeping an operator's working columns apart from those of its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_apart(df: DataFrame, used: list[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``operator`` while all columns but the ``used`` ones have names that clash with nothing.

    The result has the columns of ``df`` and then what the operator added; an added
    column replaces an old one of the same name.
    """
    names = {c: f"_passed_{i}" for i, c in enumerate(df.columns) if c not in used}
    out = operator(df.withColumnsRenamed(names))
    added = [c for c in out.columns if c not in used and c not in names.values()]
    old = [F.col(names.get(c, c)).alias(c) for c in df.columns if c not in added]
    return out.select(*old, *added)


def rows_kept(df: DataFrame, used: list[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``df`` that ``operator`` returns, with their own columns only.

    It sees only the ``used`` columns under their names, so it can't replace others.
    """
    names = {c: f"_passed_{i}" for i, c in enumerate(df.columns) if c not in used}
    return operator(df.withColumnsRenamed(names)).select(*[F.col(names.get(c, c)).alias(c) for c in df.columns])
