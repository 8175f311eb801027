"""Linear support-vector regression by cutting planes, with a proven distance from the best fit.

The summed error is a convex function of the coefficients.  Its value and slope at
any point give a plane that nowhere lies above it.  The lowest point under all planes
found so far is a lower bound of the best total, and points near it are tried next.
A pass over the rows tries several points at once and returns a few sums for each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

MAX_PASSES = 200


@dataclass(frozen=True)
class LinearFit:
    """Coefficients for features as given; ``total`` is at most ``total / bound - 1`` above the least possible."""

    features: list[str]
    weights: list[float]
    intercept: float
    total: float
    bound: float

    def prediction(self) -> Column:
        return sum((w * F.col(f) for f, w in zip(self.features, self.weights)), F.lit(self.intercept))


def lowest(planes: np.ndarray, offsets: np.ndarray, ridge: np.ndarray, reach: float) -> tuple[list[np.ndarray], float]:
    """Points on the way to the minimum of ``ridge * x**2 / 2 + max(planes @ x + offsets)``, and a lower bound of it.

    An interior-point method: a barrier keeps the height above all planes and each
    coordinate within ``reach``, and is lowered step by step.
    """
    size = planes.shape[1]
    sides = np.vstack([np.hstack([planes, -np.ones((len(planes), 1))]), np.eye(size, size + 1), -np.eye(size, size + 1)])
    limits = np.concatenate([-offsets, np.full(2 * size, reach)])
    curve, slope = np.diag([*ridge, 0.0]), np.eye(size + 1)[-1]
    x = np.append(np.zeros(size), offsets.max() + 1)
    barrier, path = 1.0, []
    while True:
        for _ in range(50):
            gaps = limits - sides @ x
            force = barrier / gaps
            gradient = curve @ x + slope + sides.T @ force
            hessian = curve + (sides.T * (force / gaps)) @ sides
            step = -np.linalg.solve(hessian, gradient)
            steepness = -gradient @ step
            if steepness < 1e-9 * barrier:
                break
            towards = sides @ step
            room = np.min(gaps[towards > 0] / towards[towards > 0], initial=np.inf)
            x = x + min(1 / (1 + np.sqrt(steepness / barrier)) if steepness > barrier / 16 else 1.0, 0.99 * room) * step
        path.append(x[:-1])
        if barrier * len(limits) < 1e-5 * max(abs(x[-1]), 1e-6):
            return path, 0.5 * x @ curve @ x + x[-1] - barrier * len(limits)
        barrier /= 8


def _standardized(rows: DataFrame, features: list[str], target: str) -> tuple[DataFrame, list[float], list[float], int]:
    """Columns x0, x1, ... and y with mean 0 and deviation 1; constant columns become 0."""
    columns = [*features, target]
    stats = rows.agg(F.count(F.lit(1)), *[f(F.col(c).cast("double")) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    means, spreads = [v or 0.0 for v in stats[1::2]], [v or 0.0 for v in stats[2::2]]
    scaled = [((F.col(c) - m) / s if s else F.lit(0.0)).alias(f"x{i}") for i, (c, m, s) in enumerate(zip(columns, means, spreads))]
    return rows.select(*scaled), means, spreads, stats[0]


def fit(rows: DataFrame, features: list[str], target: str, cost: float, margin: float, tolerance: float = 0.01) -> LinearFit | None:
    """Minimize ``|w|**2 / 2 + cost * sum(max(0, |target - prediction| - margin))`` to within ``tolerance``.

    ``w`` are the weights of standardized features.  Rows with a NULL are left out;
    without rows there is no fit.
    """
    scaled, means, spreads, count = _standardized(rows.dropna(subset=[*features, target]), features, target)
    if not count:
        return None
    size, unit = len(features), spreads[-1] or 1.0
    scaled = materialize(scaled)
    # Totals are measured in units of cost * count * unit from here on.
    ridge = np.array([unit / (cost * count)] * size + [0.0])

    def tried(points: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sums = []
        for point in points:
            off = F.col(f"x{size}") - float(point[-1]) - sum((F.col(f"x{i}") * float(point[i]) for i in range(size)), F.lit(0.0))
            beyond = F.abs(off) - margin / unit
            side = F.when(beyond > 0, -F.signum(off)).otherwise(0.0)
            sums += [F.sum(F.greatest(beyond, F.lit(0.0))), *[F.sum(side * F.col(f"x{i}")) for i in range(size)], F.sum(side)]
        found = np.array(scaled.agg(*sums).first(), float).reshape(len(points), -1) / count
        return found[:, 0], found[:, 1:]

    planes, offsets = np.zeros((1, size + 1)), np.zeros(1)
    best, total, bound, reach, points = None, np.inf, 0.0, 100.0, [np.zeros(size + 1)]
    for _ in range(MAX_PASSES):
        values, slopes = tried(points)
        planes = np.vstack([planes, slopes])
        offsets = np.append(offsets, values - np.einsum("ij,ij->i", slopes, np.array(points)))
        for point, value in zip(points, values):
            if value + ridge @ point**2 / 2 < total:
                best, total = point, value + ridge @ point**2 / 2
        path, low = lowest(planes, offsets, ridge, reach)
        if np.abs(path[-1]).max() > reach / 2:
            reach *= 10  # the bound holds only if the range of coordinates doesn't cut the minimum off
        else:
            bound = max(bound, low)
        if total <= (1 + tolerance) * bound or total < 1e-12:
            break
        points = [*path[-1:-10:-2], (path[-1] + best) / 2]
    weights = [float(w) * unit / s if s else 0.0 for w, s in zip(best[:size], spreads)]
    intercept = means[-1] + float(best[-1]) * unit - sum(w * m for w, m in zip(weights, means))
    whole = cost * count * unit
    return LinearFit(features, weights, intercept, float(total) * whole, float(bound) * whole)
