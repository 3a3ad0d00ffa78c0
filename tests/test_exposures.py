"""Shared collateral and nested funds, by hand and against a plain walk."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from ledgerlens.operators.exposures import allocate_shared, look_through
from ledgerlens.plans.exposures import nested_look_through

ROWS = "pool string, key long, amount decimal(22,3)"


def test_collateral_covers_each_amount_once(spark):
    exposures = [("A", 1, 100), ("A", 2, 60), ("B", 3, 5), ("C", 4, 7), ("C", 5, 7)]
    mitigants = [("A", 1, 90), ("A", 9, 50), ("C", 8, 30), ("D", 7, 1)]
    table = lambda rows: spark.createDataFrame([(p, k, Decimal(a)) for p, k, a in rows], ROWS)
    found = {(r.exposure_key, r.mitigant_key): int(r.amount) for r in allocate_shared(table(exposures), table(mitigants), ["pool"]).collect()}
    assert found == {(1, 1): 90, (1, 9): 10, (2, 9): 40, (2, -2): 20, (3, -3): 5, (4, 8): 7, (5, 8): 7}


def test_funds_in_a_cycle(spark):
    rows = [("d", "A", "x", False, 0.6), ("d", "A", "B", True, 0.4), ("d", "B", "y", False, 0.5), ("d", "B", "A", True, 0.5), ("e", "A", "A", True, 1.0)]
    found = {(r.day, r.fund, r.leg): (round(r.weight, 9), r.depth) for r in look_through(spark.createDataFrame(rows, "day string, fund string, leg string, is_fund boolean, weight double"), ["day"]).collect()}
    assert found == {("d", "A", "x"): (0.6, 1), ("d", "A", "y"): (0.2, 2), ("d", "A", "A"): (0.2, 2),
                     ("d", "B", "y"): (0.5, 1), ("d", "B", "x"): (0.3, 2), ("d", "B", "B"): (0.2, 2), ("e", "A", "A"): (1.0, 1)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_fund_is_looked_through_whole(spark, tables):
    base = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    trades = duckdb.sql(f"""SELECT fic_mis_date, v_netting_pool_id, v_counterparty_code, v_product_type, n_trade_skey, n_notional
        FROM '{base}/otc_trades.parquet' WHERE n_notional > 0 AND v_netting_pool_id IS NOT NULL""").fetchall()
    funds, parties = defaultdict(list), defaultdict(set)
    for day, fund, party, *rest in trades:
        funds[day, fund].append((party, *rest))
        parties[day, party].add(fund)
    expected = defaultdict(lambda: [0.0, 99])

    def walk(day, first, at, opened, weight):
        total = sum(t[3] for t in funds[day, at])
        for party, product, key, notional in funds[day, at]:
            share, leg = weight * float(notional / total), str(key)
            if product == "CDS":
                names = sorted(parties[day, party])
                leg = names[(names.index(at) + 1) % len(names)]
                if leg not in opened:
                    walk(day, first, leg, opened | {leg}, share)
                    continue
            found = expected[day, first, leg]
            found[0] += share
            found[1] = min(found[1], len(opened))

    for day, fund in funds:
        walk(day, fund, fund, {fund}, 1.0)
    got = {(r.fic_mis_date, r.fund, r.leg): (r.weight, r.depth) for r in nested_look_through(spark, base).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k][0] - expected[k][0]) < 1e-9 and got[k][1] == expected[k][1] for k in got)
