"""Trade and market-risk operators on rows made up for the test, with
hand-computed results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import capital as C
from ledgerlens.sources.warehouse import SCHEMAS

D = dt.date(2024, 3, 31)


def _trades(spark, rows):
    """rows: (key, pool, counterparty, notional, mtm, maturity days, weight, hedge)."""
    full = [
        (k, D, pool, cp, "IRS", "USD", "L", None if n is None else Decimal(n), None if m is None else Decimal(m),
         dt.date(2020, 1, 1), None if days is None else D + dt.timedelta(days=days), "ACT/365", 6, "A",
         None if w is None else Decimal(w), None if h is None else Decimal(h), 0.0, 0.0, 0.0)
        for k, pool, cp, n, m, days, w, h in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["otc_trades"])


def test_netting_pool_ead(spark):
    t = _trades(spark, [(1, "P1", "C1", 100, 30, 365, None, None), (2, "P1", "C1", 300, 20, 730, None, None)])
    r = C.netting_pools(t).collect()[0]
    m = (100 * 1 + 300 * 2) / 400
    factor = (1 - math.exp(-0.05 * m)) / (0.05 * m)
    assert r.m == pytest.approx(m) and r.ead == pytest.approx(50.0)
    assert r.adj_ead == pytest.approx(m * 50 * factor)


def test_cva_charge_golden(spark):
    # One counterparty with weight 1, pool exposure 100 and no hedge: x = 100,
    # charge = 2.33 x sqrt(50^2 + 0.75 x 100^2) = 233, RWA = 12.5 x 233.
    t = _trades(spark, [(1, "P1", "C1", 10, 0, 365, "1", None), (2, "P1", "C1", 30, 0, 365, "1", None)])
    pools = spark.createDataFrame([(D, "P1", 100.0)], "fic_mis_date date, v_netting_pool_id string, adj_ead double")
    got = {r.n_trade_skey: r for r in C.cva_charge(t, pools).collect()}
    assert got[1].charge == pytest.approx(233.0) and got[1].rwa == pytest.approx(2912.5)
    assert got[1].charge_alloc + got[2].charge_alloc == pytest.approx(233.0)
    assert got[2].charge_alloc == pytest.approx(233.0 * 30 / 40)


def test_default_fund_capital(spark):
    rows = spark.createDataFrame(
        [("Q", True, 1000.0, 50.0, 0.0, 200.0), ("N", False, 1000.0, 50.0, 10.0, 200.0)],
        "house string, qualifying boolean, member_ead double, funded double, unfunded double, total_funded double",
    )
    got = {r.house: r for r in C.default_fund_capital(rows).collect()}
    # K = 1000 x 0.2 x 0.08 = 16; qualifying: max(16 x 50/200, 0.0016 x 50) = 4.
    assert got["Q"].hypothetical_capital == pytest.approx(16.0)
    assert (got["Q"].capital, got["Q"].rwa) == pytest.approx((4.0, 50.0))
    # Non-qualifying: RWA = 12.5 x (50 + 10) = 750, capital 8% of it.
    assert (got["N"].rwa, got["N"].capital) == pytest.approx((750.0, 60.0))


def test_maturity_ladder_single_long(spark):
    # 1000 long at half a year: band 3 (weight 0.40%), weighted long 4.
    # Vertical term 5% x 4 = 0.2; no offsets; net open 4.
    pos = spark.createDataFrame([(D, "USD", 1000.0, 0.5)], "fic_mis_date date, v_ccy_code string, s double, y double")
    r = C.maturity_ladder(pos, F.col("s"), F.col("y")).collect()[0]
    assert r.vertical_charge == pytest.approx(0.2)
    assert r.charge == pytest.approx(4.2)


def test_maturity_ladder_with_offsets(spark):
    # Weighted: zone 1: +40 (0.4% of 10,000) and -14 (0.7% of 2,000); zone 2: -35 (1.75% of 2,000); zone 3: -32.5 (3.25% of 1,000).
    rows = [(10000.0, 0.5), (-2000.0, 1.0), (-2000.0, 2.5), (-1000.0, 5.0), (None, 5.0), (5.0, None)]
    pos = spark.createDataFrame([(D, "USD", s, y) for s, y in rows], "fic_mis_date date, v_ccy_code string, s double, y double")
    [r] = C.maturity_ladder(pos, F.col("s"), F.col("y")).collect()
    assert r.vertical_charge == pytest.approx(0.05 * (40 + 14 + 35 + 32.5))
    # Zone 1 matches 14 inside and has 26 left, which zone 2 offsets; zones 2 and 3 are both short.
    assert r.zone_charge == pytest.approx(0.4 * 14)
    assert r.adjacent_charge == pytest.approx(0.4 * 26)
    assert r.far_charge == 0
    assert r.net_open == pytest.approx(41.5)
    # Without zone 2, what is left of zone 1 meets zone 3 in full.
    [far] = C.maturity_ladder(pos.filter("y is null or y <> 2.5"), F.col("s"), F.col("y")).collect()
    assert (far.adjacent_charge, far.far_charge, far.net_open) == pytest.approx((0.0, 26.0, 6.5))


def test_option_charges(spark):
    opts = spark.createDataFrame(
        [(D, -2.0, 0.2, 100.0), (D, 3.0, None, 50.0), (D, -1.0, 0.1, -40.0)],
        "fic_mis_date date, n_gamma double, n_volatility double, n_vega double",
    )
    r = C.option_charges(opts).collect()[0]
    # |-2| + |-1| = 3; 0.0025 x (0.2 x 100 + 0.1 x -40) = 0.04.
    assert r.gamma_part == pytest.approx(3.0) and r.vega_part == pytest.approx(0.04)
    assert r.charge == pytest.approx(3.04)
