"""Risk weights of rated parties, worked out by hand; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.operators.ratings import agency_weights
from ledgerlens.plans import trades
from tests.test_month_end import save

DAY, OLD, NEW = dt.date(2024, 6, 30), dt.date(2023, 1, 1), dt.date(2024, 1, 1)


def test_weights_from_several_agencies(spark):
    agencies = [("P", True, True), ("Q", True, True), ("R", True, True), ("X", True, None), ("Y", False, True)]
    ratings = [
        ("one", "P", "A1", OLD, None), ("one", "X", "A3", OLD, None), ("one", "Y", "A3", OLD, None),
        ("two", "P", "A1", OLD, None), ("two", "Q", "B3", OLD, None),
        ("three", "P", "A3", OLD, None), ("three", "Q", "B1", OLD, None), ("three", "R", "A2", OLD, None),
        ("changed", "P", "A1", OLD, None), ("changed", "P", "A2", NEW, None), ("changed", "P", "A1", NEW, None),
        ("past", "P", "A1", OLD, dt.date(2024, 6, 29)), ("later", "P", "A1", dt.date(2024, 7, 1), None), ("last day", "P", "A1", OLD, DAY),
        ("off scale", "P", "B1", OLD, None), (None, "P", "A1", OLD, None),
    ]
    scales = [("P", f"A{k}", k) for k in (1, 2, 3)] + [("Q", f"B{k}", k) for k in (1, 2, 3)] + [(a, f"A{k}", k) for a in "RXY" for k in (1, 2, 3)]
    parties = ["one", "one", "two", "three", "changed", "past", "later", "last day", "off scale", "unknown", None]
    found = agency_weights(
        spark.createDataFrame([(k, p, "BANK", DAY) for k, p in enumerate(parties)] + [(99, "one", None, DAY)], "id int, party string, party_type string, day date"),
        spark.createDataFrame(ratings, "party string, agency string, rating string, valid_from date, valid_to date"),
        spark.createDataFrame(agencies, "agency string, regulator_allows boolean, bank_allows boolean"),
        spark.createDataFrame(scales, "agency string, rating string, step int"),
        spark.createDataFrame([("BANK", 1, 0.2), ("BANK", 2, 0.5), ("BANK", 3, 1.5)], "party_type string, step int, risk_weight double"), 1.0)
    rows = found.collect()
    assert len(rows) == 12
    assert {(r.party, r.party_type, r.n_ratings, r.risk_weight) for r in rows} == {
        ("one", "BANK", 1, 0.2), ("two", "BANK", 2, 1.5), ("three", "BANK", 3, 0.5), ("changed", "BANK", 1, 0.5), ("last day", "BANK", 1, 0.2),
        *((p, "BANK", 0, 1.0) for p in ("past", "later", "off scale", "unknown", None)), ("one", None, 0, 1.0)}


def test_weights_by_party_type_and_grade(spark, tmp_path):
    given = [(1, "IRS", "AAA", 0.2), (2, "IRS", "BBB", 0.5), (3, "COM", "BBB", 1.0), (4, "EQO", "CCC", 1.0), (5, "IRS", None, 1.0), (6, "IRS", "ZZ", 1.0)]
    # The chart knows banks only, so corporate trades take the weight of unrated ones.
    save(spark, tmp_path, "coa_details", [{"v_gl_code": "1", "v_party_type_code": "BANK"}, {"v_gl_code": "2", "v_party_type_code": "BANK"}, {"v_gl_code": "3"}])
    save(spark, tmp_path, "otc_trades", [{"fic_mis_date": DAY, "n_trade_skey": k, "v_product_type": p, "v_rating_grade": g} for k, p, g, _ in given])
    found = {r.n_trade_skey: r.risk_weight for r in trades.assign_risk_weights(spark, str(tmp_path)).collect()}
    assert found == {k: w for k, _, _, w in given}


def test_order_within_a_pool(spark, tmp_path):
    rows = [  # key, side, weight, currency, notional
        (1, "S", 0.9, "EUR", 900), (2, "L", 0.1, "USD", 500), (3, "L", 0.5, "USD", 100), (4, "L", 0.5, "EUR", 100), (5, "L", 0.5, "USD", 300), (6, "L", 0.5, "USD", 300)]
    columns = ("n_trade_skey", "v_side", "n_cva_weight", "v_ccy_code", "n_notional")
    pool = [dict(zip(columns, (k, s, Decimal(str(w)), c, Decimal(n))), v_netting_pool_id="P") for k, s, w, c, n in rows]
    pool += [{"n_trade_skey": 7, "v_netting_pool_id": "Q"}, {"n_trade_skey": 8}]
    save(spark, tmp_path, "otc_trades", [row | {"fic_mis_date": DAY} for row in pool])
    found = {r.n_trade_skey: (r.pool_kind, r.allocation_rank) for r in trades.allocation_rank(spark, str(tmp_path)).collect()}
    assert found == {4: ("ONE_TO_MANY", 1), 5: ("ONE_TO_MANY", 2), 6: ("ONE_TO_MANY", 3), 3: ("ONE_TO_MANY", 4), 2: ("ONE_TO_MANY", 5),
                     1: ("ONE_TO_MANY", 6), 7: ("ONE_TO_ONE", 1)}
