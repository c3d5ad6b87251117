"""Shared fixtures: one local Spark session, the test data folders, DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from branchlens.session import get_spark

TABLES = ["saved_pages", "raw_branches", "raw_reviews", "place_details", "lexicon", "lemmas", "stop_words",
          "banks", "cities"]


@pytest.fixture(scope="session")
def spark():
    s = get_spark("local[4]", 8, app_name="branchlens-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="branchlens-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", round(v, 9))
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if isinstance(v, (list, tuple)):
        return ("4list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return ("5val", str(v))


def rows_of(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    exp = sorted(tuple(_norm(x) for x in r) for r in expected)
    got = rows_of(df)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diff, diff[:3]
