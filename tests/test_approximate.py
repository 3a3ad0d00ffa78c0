"""Approximate distinct counts and quantiles stay within their stated error."""

from __future__ import annotations

import os

import duckdb

from ledgerlens.plans import positions
from tests.conftest import data_root


def _path(name, table):
    return os.path.join(data_root(), name, f"{table}.parquet")


def test_approx_distinct_accounts_within_error(spark):
    base = os.path.join(data_root(), "sf0.01")
    exact = {
        (d, c): n for d, c, n in duckdb.sql(
            f"SELECT fic_mis_date, v_gl_code, count(DISTINCT v_account_number) "
            f"FROM '{_path('sf0.01', 'product_positions')}' GROUP BY ALL").fetchall()
    }
    got = {(r.fic_mis_date, r.v_gl_code): r.n_accounts for r in positions.approx_distinct_accounts(spark, base).collect()}
    assert set(got) == set(exact)
    big = [k for k, n in exact.items() if n >= 1000]
    good = sum(1 for k in big if abs(got[k] - exact[k]) <= 0.05 * exact[k])
    assert good >= 0.95 * len(big)
    assert all(abs(got[k] - n) <= 5 for k, n in exact.items() if n < 1000)


def test_balance_quantiles_rank_error(spark):
    base = os.path.join(data_root(), "sf0.01")
    values = {}
    for d, e, b in duckdb.sql(
        f"SELECT fic_mis_date, v_lv_code, n_eop_bal FROM '{_path('sf0.01', 'product_positions')}'"
    ).fetchall():
        values.setdefault((d, e), []).append(b)
    for r in positions.balance_quantiles(spark, base).collect():
        vals = sorted(values[(r.fic_mis_date, r.v_lv_code)])
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            assert got in vals
            target = q * n
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)
