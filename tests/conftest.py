"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import decimal
import math
import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from ledgerlens.session import build_session

    s = build_session(master="local[4]", app_name="ledgerlens-tests", shuffle_partitions=4)
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("ckpt")))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


TABLES = [
    "product_positions", "gl_data", "coa_details", "capital_ranges", "lob_mapping",
    "ops_income", "acct_heads", "run_parameters", "otc_trades", "sql_sources",
    "batch_tasks", "run_log", "events", "embeddings", "documents",
]


def duck_rows(base_dir: str, sql: str):
    """Run ``sql`` in DuckDB over views named after the tables in ``base_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def k(x):
        if isinstance(x, float):
            return (False, "float", round(x, 4))
        if isinstance(x, tuple):
            return (False, "tuple", str(x))
        return (x is None, str(type(x)), x if x is not None else 0)
    return tuple(k(x) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected_cols, expected_rows):
    """Compare a Spark result with expected rows as multisets (column order by name)."""
    got_cols = spark_df.columns
    assert got_cols == list(expected_cols), f"columns {got_cols} != {list(expected_cols)}"
    got = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected_rows), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows != {len(exp)} expected"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert _close(g, e), f"row {i}: {g} != {e}"
