"""Shared fixtures: one local Spark session, the data folders, and a comparator
that checks a Spark result against a reference SQL query run by DuckDB over the
same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from strata.session import local_session

TABLES = (
    "inventory outlet retail_txn layoffs listings load_readings subscribers campaign_calls "
    "messages photos banknotes passengers customer nation orders lineitem part supplier region"
).split()


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="strata-tests")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(root: str, sql: str, row_numbers: bool = False):
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view.

    With ``row_numbers`` each view also has ``file_row_number``, the row's position in its file.
    """
    con = duckdb.connect()
    option = ", file_row_number = true" if row_numbers else ""
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}'{option})")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalized_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_matches_sql(df, root: str, sql: str, digits: int = 9, check_names: bool = True, row_numbers: bool = False):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    cols, expected = duck(root, sql, row_numbers)
    got = [tuple(r) for r in df.collect()]
    if check_names:
        assert df.columns == cols, (df.columns, cols)
    e, g = normalized_rows(expected, digits), normalized_rows(got, digits)
    if e != g:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
