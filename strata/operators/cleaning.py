"""Cleaning operators: canonical spellings, sentinels, missing values, imputation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def canonicalize(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact spellings by their canonical value; other values (and NULL) pass unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    by_target: dict[str, list[str]] = {}
    for spelling, target in mapping.items():
        by_target.setdefault(target, []).append(spelling)
    out = None
    for target, spellings in by_target.items():
        cond = col.isin(*spellings)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return col if out is None else out.otherwise(col)


def canonicalize_prefix(c: Column | str, prefix: str, target: str, ignore_case: bool = True) -> Column:
    """Values starting with ``prefix`` become ``target``; the rest pass unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    probe = F.lower(col) if ignore_case else col
    return F.when(probe.startswith(prefix.lower() if ignore_case else prefix), F.lit(target)).otherwise(col)


def split_by_required(df: DataFrame, required: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (complete, quarantined) by NULLs in the required columns.

    Both halves come from one predicate and its negation, so every input row lands
    in exactly one of them.
    """
    complete = F.lit(True)
    for name in required:
        complete = complete & F.col(name).isNotNull()
    return df.filter(complete), df.filter(~complete)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """SQL ``DELETE ... WHERE cond``: rows where the condition is NULL are kept."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, assignments: Mapping[str, Column], cond: Column | None = None) -> DataFrame:
    """SQL ``UPDATE ... SET ... [WHERE cond]`` as one projection, keeping each column's type."""
    types = dict(df.dtypes)
    new_cols = {}
    for name, value in assignments.items():
        v = value if cond is None else F.when(F.coalesce(cond, F.lit(False)), value).otherwise(F.col(name))
        new_cols[name] = v.cast(types[name])
    return df.withColumns(new_cols)


def most_frequent(df: DataFrame, col: str):
    """Scalar subquery: the most frequent non-NULL value, the smallest on ties.

    Values are counted first (partial aggregation), so no single task holds all values.
    """
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by(col, F.struct(-F.col("_n"), F.col(col)))).scalar()


def winsorize(df: DataFrame, cols: Iterable[str], lower: float = 0.15, upper: float = 0.15) -> DataFrame:
    """Clamp each column to its (k+1)-th and (n-k)-th smallest values, k = floor(limit * n).

    n counts all rows; order statistics come from exact positions (no interpolation).
    """
    from strata.operators.positions import value_positions

    out = df
    for c in cols:
        n = df.agg(F.count(F.lit(1))).scalar()
        k_lo, k_hi = F.floor(n * F.lit(lower)), F.floor(n * F.lit(upper))
        placed = value_positions(df, c)
        lo = placed.filter((F.col("_from") <= k_lo) & (F.col("_upto") > k_lo)).agg(F.max(c)).scalar()
        last = n - k_hi - 1
        hi = placed.filter((F.col("_from") <= last) & (F.col("_upto") > last)).agg(F.max(c)).scalar()
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), lo), hi)))
    return out


def trim_upper_sigma(df: DataFrame, cols: Iterable[str], k: float = 3.0) -> DataFrame:
    """Keep rows with x <= mean + k * sample deviation, one column after another.

    Each column's limit is computed on the rows left by the previous columns.  Only
    rows that are certainly above it are dropped: a NULL stays, and so does every row
    where a single value has no deviation.
    """
    out = df
    for c in cols:
        stats = out.agg(F.avg(c).alias("m"), F.stddev_samp(c).alias("s"))
        limit = stats.select("m").scalar() + k * stats.select("s").scalar()
        from strata.session import materialize

        out = materialize(out.filter(~F.coalesce(F.col(c) > limit, F.lit(False))))
    return out


def replace_sentinels(df: DataFrame, rules: Mapping[str, Iterable]) -> DataFrame:
    """Turn the listed sentinel values of each column ('', ' ', '?', 0, ...) into NULL."""
    out = {}
    for col, values in rules.items():
        cond = F.col(col).isin(*list(values))
        out[col] = F.when(cond, F.lit(None).cast(dict(df.dtypes)[col])).otherwise(F.col(col))
    return df.withColumns(out)


# English number words and their values, for columns that spell small numbers out.
NUMBER_WORDS = {
    "zero": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8,
    "nine": 9, "ten": 10, "eleven": 11, "twelve": 12, "thirteen": 13, "fourteen": 14, "fifteen": 15,
    "sixteen": 16, "seventeen": 17, "eighteen": 18, "nineteen": 19, "twenty": 20, "thirty": 30,
    "forty": 40, "fifty": 50, "sixty": 60, "seventy": 70, "eighty": 80, "ninety": 90,
}


def number_from_words(c) -> "F.Column":
    """'eleven' gives 11 and 'twenty one' or 'twenty-one' gives 21; digits pass through; other text gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    words = F.split(F.regexp_replace(F.lower(F.trim(col)), "-", " "), r"\s+")
    lookup = F.create_map(*[x for k, v in NUMBER_WORDS.items() for x in (F.lit(k), F.lit(v))])
    values = F.transform(words, lambda w: lookup[w])
    total = F.aggregate(values, F.lit(0), lambda acc, v: acc + v)
    known = F.forall(values, lambda v: v.isNotNull())
    return F.coalesce(col.try_cast("int"), F.when(known & (F.size(words) > 0), total))
