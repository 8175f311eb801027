"""Seeded, partition-independent pseudo-random numbers.

``rand()`` and ``randomSplit`` depend on how rows are partitioned, so a rerun
after a repartition (or a lost executor) can draw differently.  These draws are
a pure function of a seed and the row's key: the first 15 hex digits of
``md5('<seed>:<key>')`` read as a fraction of 16**15.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(16**15)


def seeded_uniform(seed: int | str, *keys: Column | str) -> Column:
    """A number in [0, 1) determined by the seed and the key columns."""
    parts = [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    text = F.concat_ws(":", F.lit(str(seed)), *parts)
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("double") / F.lit(_SCALE)
