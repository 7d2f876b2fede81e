"""Shared fixtures: one local Spark session and the folders of test tables.

The tables live under the folder named by ``TEST_DATA_DIR``, which holds
``sf0.001``, ``sf0.01`` and ``sf0.1`` (and the small ``odd`` copy with nulls
and repeated keys beside them).
"""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile

import duckdb
import numpy as np
import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)

TABLES = (
    "fake_articles", "real_articles", "labeled_posts", "predict_requests",
    "encoder_logits", "word_vectors", "wordpiece_vocab", "published_model",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", pytrace=False)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="veracity-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("veracity-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        path = f"{os.path.dirname(data_root())}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale-factor folders")
    return path


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` registered as a view by name."""
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(v):
    """A comparable form of a cell: UTC-naive ISO timestamps, tuples for arrays and maps."""
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(sorted((normal(k), normal(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(normal(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normal(x) for x in v)
    if hasattr(v, "tolist"):
        return normal(v.tolist())
    return v


def _sort_key(row):
    """Sort rows by their values with floats rounded, so tiny float noise keeps the order."""
    def k(v):
        if isinstance(v, float):
            return ("f", round(v, 4))
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return (type(v).__name__, repr(v))
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Multiset equality of two row lists, with floats compared to a relative 1e-6."""
    a = sorted((tuple(normal(x) for x in r) for r in actual), key=_sort_key)
    e = sorted((tuple(normal(x) for x in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i} differs:\n  got      {x!r}\n  expected {y!r}"


def plan_of(df) -> str:
    """The physical plan of ``df``, as Spark would run it."""
    return df._jdf.queryExecution().executedPlan().toString()
