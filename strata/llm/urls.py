"""Judging URLs by path templates learned per host from partly labelled pages.

Paths of a host form a tree of segments.  From the top down, segments with few pages
(page numbers, slugs) become the wildcard ``*``, and so do branches whose share of
blocked pages does not differ clearly from their siblings'.  Blocked branches say
nothing about siblings without labels: an unlabelled branch beside blocked pages keeps
its name, and branches with only blocked labels share a wildcard of their own, ``*!``.
Each resulting template is blocked if its labelled pages are mostly blocked, with
counts smoothed towards the share over all hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import set_apart
from strata.session import materialize
from strata.sources.tables import read_table

# Verdict and "host/path" prefix of the site rules; a rule also covers subdomains.
SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
MIN_PAGES = 5  # pages that a segment needs to keep its name
CLEAR_Z = 1.96  # standard errors between the block rates of branches that stay apart
ALL_BLOCKED = "*!"  # wildcard of branches whose labels are all blocked
PRIOR_PAGES = 4.0  # weight of the overall block rate in each template's
BLOCK_FROM = 0.8  # smoothed share of blocked pages from which a template is blocked

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; else null."""
    found = [F.lit(None).cast("struct<length:int,rule:string,verdict:string>")] * 2
    for verdict, rule in rules:
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.greatest(*found)


def _joined(pages: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, nulls being equal."""
    renamed = nodes.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return pages.join(renamed, same, "left").drop(*[f"_of_{k}" for k in keys])


def with_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` to rows with ``host``, ``path`` and ``blocked`` (1, 0 or null if unlabelled)."""
    counts = [F.count("*").alias("_n"), F.count("blocked").alias("_known"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("_bad")]
    rows = pages.withColumns({"_parts": F.split(F.substr(F.col("path"), F.lit(2)), "/"), "template": F.lit("")})
    level = 0
    while True:
        rows = materialize(rows.withColumn("_part", F.get("_parts", F.lit(level))))
        going_on = rows.filter("_part IS NOT NULL").groupBy("host", "template").count()
        if going_on.filter(F.col("count") >= MIN_PAGES).isEmpty():
            break  # no branch from here on can keep its name
        level += 1
        branches = rows.filter("_part IS NOT NULL").groupBy("host", "template", "_part").agg(*counts)
        parents = branches.groupBy("host", "template").agg(*[F.sum(c).alias(f"{c}_all") for c in ("_n", "_known", "_bad")])
        both = _joined(branches, parents, ["host", "template"])
        others = F.col("_known_all") - F.col("_known")
        pooled = F.col("_bad_all") / F.col("_known_all")
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("_known") + 1 / others))
        gap = F.abs(F.col("_bad") / F.col("_known") - (F.col("_bad_all") - F.col("_bad")) / others)
        apart = (F.col("_known") > 0) & (others > 0) & (gap > CLEAR_Z * error)
        unlabelled = (F.col("_known") == 0) & (F.col("_bad_all") > 0)
        all_blocked = (F.col("_known") > 0) & (F.col("_bad") == F.col("_known")) & (F.col("_n_all") - F.col("_n") > others)
        step = F.when(apart | unlabelled, F.col("_part")).when(all_blocked, F.lit(ALL_BLOCKED))
        steps = both.filter(F.col("_n") >= MIN_PAGES).select("host", "template", "_part", step.alias("_step"))
        rows = _joined(rows, steps.filter("_step IS NOT NULL"), ["host", "template", "_part"]).withColumn(
            "template",
            F.when(F.col("_part").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), F.coalesce("_step", F.lit("*")))),
        ).drop("_step")
    left = F.greatest(F.size("_parts") - level, F.lit(0))
    return rows.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), left))).drop("_part", "_parts")


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]] = SITE_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``template`` to rows with a ``url``.

    Rules label the pages they fit; templates decide the others.  A null URL or one
    without ``://`` has an empty host and path and is judged like the other pages of
    that host.  Existing columns of these names are replaced; all rows are kept.
    """
    return set_apart(pages, ["url"], lambda apart: _judged(apart, rules))


def _judged(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    host, path = host_and_path(F.col("url"))
    rows = pages.withColumns({"host": host, "path": path})
    rows = rows.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = materialize(with_templates(rows.withColumn("blocked", (F.col("_rule.verdict") == "block").cast("int"))))
    counts = rows.groupBy("host", "template").agg(F.sum("blocked").alias("_bad"), F.count("blocked").alias("_known"))
    overall = rows.agg(F.avg("blocked")).first()[0] or 0.0
    share = (F.coalesce("_bad", F.lit(0)) + PRIOR_PAGES * overall) / (F.col("_known") + PRIOR_PAGES)
    blocked = counts.filter((F.col("_known") > 0) & (share >= BLOCK_FROM)).select("host", "template", F.lit("block").alias("_learned"))
    return (
        _joined(rows, blocked, ["host", "template"])
        .withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce("_rule.verdict", "_learned", F.lit("allow"))})
        .drop("_rule", "_learned", "blocked")
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judged(pages).select("page_id", "host", "path", "rule", "verdict", "template")
