"""Boosted trees for two classes, and a search that fits many settings side by side.

A grid of settings needs hundreds of fits over the same rows.  The labelled rows are
therefore bounded, encoded once as small codes and handed to every task; each task fits
its own settings, and only their scores come back.

Each number is cut into bins and split at a bin's edge.  Each text level is a column of
its own that a split tests for equality, without a wide table of indicators.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 64
ROUNDS = 100
ROW_SHARE, COLUMN_SHARE = 0.9, 0.5  # drawn anew for each tree
MIN_HESSIAN = 1.0  # least sum of second derivatives on both sides of a split


@dataclass(frozen=True)
class Setting:
    max_depth: int = 3
    learning_rate: float = 0.1
    gamma: float = 0.0  # what a split must gain
    reg_lambda: float = 1.0  # pull of leaf values towards zero
    scale_pos_weight: float = 1.0  # weight of a row of the positive class


@dataclass(frozen=True)
class Encoder:
    """Bin edges by number column and levels by text column.

    Every (column, bin) and (column, level) has a cell number of its own.  Nulls and
    unseen levels have the first cell of their column.
    """

    edges: dict[str, list[float]]
    levels: dict[str, list[str]]

    @classmethod
    def fitted(cls, rows: pd.DataFrame, numbers: list[str], texts: list[str]) -> Encoder:
        shares = np.linspace(0, 1, BINS - 1)[:-1]
        edges = {c: np.unique(rows[c].dropna().astype(float).quantile(shares).dropna()).tolist() for c in numbers}
        return cls(edges, {c: sorted(rows[c].dropna().unique()) for c in texts})

    @property
    def number_cells(self) -> int:
        return BINS * len(self.edges)

    def cells(self, rows: pd.DataFrame) -> np.ndarray:
        """Cell numbers, one column for each of the table's."""
        out, first = [], 0
        for name, edges in self.edges.items():
            values = rows[name].to_numpy(float, na_value=np.nan)
            out.append(first + np.where(np.isnan(values), 0, 1 + np.searchsorted(edges, values)))
            first += BINS
        for name, levels in self.levels.items():
            out.append(first + 1 + pd.Categorical(rows[name], categories=levels).codes.astype(np.int64))
            first += 1 + len(levels)
        return np.stack(out, axis=1)

    def columns(self) -> tuple[np.ndarray, np.ndarray]:
        """For each cell: its place among the table's columns, and its feature (-1 for a text's first cell)."""
        widths = [BINS] * len(self.edges) + [1 + len(levels) for levels in self.levels.values()]
        column = np.repeat(np.arange(len(widths)), widths)
        feature = np.repeat(np.arange(len(self.edges)), BINS).tolist()
        count = len(self.edges)
        for levels in self.levels.values():
            feature += [-1, *range(count, count + len(levels))]
            count += len(levels)
        return column, np.array(feature)


@dataclass(frozen=True)
class BoostedClassifier:
    """Full binary trees: ``splits`` holds a cell for each inner node, level by level, -1 where all rows go left."""

    encoder: Encoder
    splits: list[list[int]]
    leaves: list[list[float]]

    def margins(self, cells: np.ndarray) -> np.ndarray:
        """Log odds of the positive class for encoded rows."""
        column, _ = self.encoder.columns()
        out = np.zeros(len(cells))
        for splits, leaves in zip(self.splits, self.leaves):
            node, level = np.zeros(len(cells), dtype=np.int64), 0
            while 2**level < len(leaves):
                chosen = np.array(splits[2**level - 1 : 2 ** (level + 1) - 1])
                node = 2 * node + _goes_right(cells, chosen[node], column, self.encoder.number_cells)
                level += 1
            out += np.array(leaves)[node]
        return out

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedClassifier:
        saved = json.loads(spark.read.text(path).first()[0])
        return cls(Encoder(**saved["encoder"]), saved["splits"], saved["leaves"])

    def scored(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` of the positive class."""
        names = [*self.encoder.edges, *self.encoder.levels]

        @F.pandas_udf("double")
        def probability(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(1 / (1 + np.exp(-self.margins(self.encoder.cells(rows)))))

        return df.withColumn("probability", probability(F.struct(*names)))


def _goes_right(cells: np.ndarray, split: np.ndarray, column: np.ndarray, number_cells: int) -> np.ndarray:
    own = cells[np.arange(len(cells)), column[split]]
    return (split >= 0) & np.where(split < number_cells, own > split, own == split)


def _best_splits(g: np.ndarray, h: np.ndarray, offered: np.ndarray, totals: np.ndarray, numbers: int, setting: Setting) -> np.ndarray:
    """The cell with the largest gain for each node, from sums of derivatives by node and cell; -1 without a gain."""
    for sums in (g, h):  # a number's right side is all that lies in higher bins
        bins = sums[:, : numbers * BINS].reshape(len(sums), numbers, BINS)
        sums[:, : numbers * BINS] = (bins.sum(axis=2, keepdims=True) - bins.cumsum(axis=2)).reshape(len(sums), -1)
    g_all, h_all = totals[:, :1], totals[:, 1:]
    strength = setting.reg_lambda + 1e-12
    gain = g**2 / (h + strength) + (g_all - g) ** 2 / (h_all - h + strength) - g_all**2 / (h_all + strength)
    gain = np.where(offered & (h >= MIN_HESSIAN) & (h_all - h >= MIN_HESSIAN), gain / 2 - setting.gamma, 0.0)
    return np.where(gain.max(axis=1) > 1e-9, gain.argmax(axis=1), -1)


def fit(encoder: Encoder, cells: np.ndarray, labels: np.ndarray, setting: Setting, rounds: int = ROUNDS, seed: int = 1) -> BoostedClassifier:
    """Fit trees to encoded rows and their 0/1 labels by second-order boosting of the log loss."""
    draw = np.random.default_rng(seed)
    column, feature = encoder.columns()
    size, width, numbers = len(column), cells.shape[1], len(encoder.edges)
    weight = np.where(labels == 1, setting.scale_pos_weight, 1.0)
    margin = np.zeros(len(cells))
    all_splits, all_leaves = [], []
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-margin))
        drawn = draw.random(len(cells)) < ROW_SHARE
        first = np.where(drawn, weight * (chance - labels), 0.0)
        second = np.where(drawn, weight * chance * (1 - chance), 0.0)
        features = feature.max() + 1
        offered = (draw.permutation(features) < np.ceil(COLUMN_SHARE * features))[feature] & (feature >= 0)
        spread = np.repeat(first, width), np.repeat(second, width)
        node, splits = np.zeros(len(cells), dtype=np.int64), []
        for level in range(setting.max_depth):
            at = (node[:, None] * size + cells).ravel()
            g, h = (np.bincount(at, s, 2**level * size).reshape(-1, size) for s in spread)
            totals = np.stack([np.bincount(node, s, 2**level) for s in (first, second)], axis=1)
            best = _best_splits(g, h, offered, totals, numbers, setting)
            splits += best.tolist()
            node = 2 * node + _goes_right(cells, best[node], column, encoder.number_cells)
        g, h = (np.bincount(node, s, 2**setting.max_depth) for s in (first, second))
        leaves = -setting.learning_rate * g / (h + setting.reg_lambda + 1e-12)
        margin += leaves[node]
        all_splits.append(splits)
        all_leaves.append(leaves.tolist())
    return BoostedClassifier(encoder, all_splits, all_leaves)


def ranking_score(scores: np.ndarray, labels: np.ndarray) -> float | None:
    """Area under the ROC curve, ties counting half; None unless both classes occur."""
    positive = int(labels.sum())
    negative = len(labels) - positive
    if not positive or not negative:
        return None
    ranks = pd.Series(scores).rank().to_numpy()
    return float((ranks[labels == 1].sum() - positive * (positive + 1) / 2) / (positive * negative))


def searched(
    spark: SparkSession, grid: list[Setting], encoder: Encoder, cells: np.ndarray, labels: np.ndarray, folds: np.ndarray,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Every setting with ``mean_auc`` over the folds, one task each.

    Folds where one class is missing, from either side, have no score; ``mean_auc`` is null if none has.
    """
    data = spark.sparkContext.broadcast((encoder, cells.astype(np.int32), labels, folds))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, cells, labels, folds = data.value
        for batch in batches:
            means = []
            for row in batch.itertuples(index=False):
                found = []
                for fold in np.unique(folds):
                    held = folds == fold
                    if len(np.unique(labels[~held])) == 2 and len(np.unique(labels[held])) == 2:
                        model = fit(encoder, cells[~held], labels[~held], Setting(*row), rounds)
                        found.append(ranking_score(model.margins(cells[held]), labels[held]))
                means.append(float(np.mean(found)) if found else None)
            yield batch.assign(mean_auc=pd.Series(means, dtype="float64"))

    types = {"int": "int", "float": "double"}
    schema = ", ".join(f"{f.name} {types[f.type]}" for f in fields(Setting))
    settings = spark.createDataFrame([tuple(asdict(s).values()) for s in grid], schema)
    return settings.repartition(len(grid)).mapInPandas(scored, f"{schema}, mean_auc double")
