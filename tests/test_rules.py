"""Hand-worked cases of rating, look-through, cover, counting and discrepancy rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

from ledgerlens.operators import relational as R
from ledgerlens.operators import staging, trace
from ledgerlens.plans import positions, trades
from ledgerlens.sources.warehouse import SCHEMAS
from tests.conftest import duck_rows


def test_only_agreeing_ratings_are_eligible(spark):
    rows = [(1, "a", 0.5), (1, "b", 0.2), (2, "a", 0.5), (2, "b", 0.5), (2, "c", None), (3, "a", None)]
    found = R.rank_ratings(spark.createDataFrame(rows, "e int, agency string, w double"), ["e"], "w", "agency").collect()
    assert {(r.e, r.agency): (r.weight_rank, r.eligible) for r in found} == {
        (1, "a"): (2, False), (1, "b"): (1, False), (2, "a"): (1, True), (2, "b"): (1, False), (2, "c"): (2, False), (3, "a"): (1, False)}


def test_legs_are_numbered_within_each_trade(spark, sf_small):
    legs = defaultdict(list)
    for r in trades.expand_legs(spark, sf_small).collect():
        legs[r.n_trade_skey].append(r.leg_no)
    assert all(sorted(x) == list(range(1, len(x) + 1)) for x in legs.values())
    assert max(map(len, legs.values())) == 2


def test_restated_exposures_are_covered_once(spark, tmp_path):
    day, names = dt.date(2024, 1, 31), SCHEMAS["product_positions"].names
    given = [("A", None, 100, 1), ("A", None, 80, 2), ("A", None, 80, 2), ("A-ADJ", "A", 30, 1), ("A-ADJ", "A", 50, 2)]
    rows = []
    for account, parent, balance, hour in given:
        row = dict.fromkeys(names) | {"fic_mis_date": day, "v_account_number": account, "v_lv_code": "LE01", "v_orig_acct_no": parent}
        rows.append(tuple((row | {"n_eop_bal": Decimal(balance), "load_ts": dt.datetime(2024, 2, 1, hour)})[n] for n in names))
    spark.createDataFrame(rows, SCHEMAS["product_positions"]).write.parquet(os.path.join(tmp_path, "product_positions.parquet"))
    found = positions.split_sub_exposures(spark, str(tmp_path)).collect()
    assert sorted((r.v_account_number, r.v_mitigant_account, r.n_amount) for r in found) == [("-A", None, 30.0), ("A", "A-ADJ", 50.0)]


def test_approximate_counts_of_groups_below_a_thousand(spark, sf_small):
    base = os.path.join(os.path.dirname(sf_small), "sf0.1")
    _, exact = duck_rows(base, "SELECT fic_mis_date, v_gl_code, count(DISTINCT v_account_number) FROM product_positions GROUP BY 1, 2")
    exact = {(a, b): n for a, b, n in exact}
    found = {(r.fic_mis_date, r.v_gl_code): r.n_accounts for r in positions.approx_distinct_accounts(spark, base).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 5 for k, n in exact.items() if n < 1000)


def test_the_earliest_failing_step_is_named(spark):
    steps = [("k", 1, "COPY", 100.0, None, True, 5), ("k", 2, "OVERRIDE", 0.0, None, True, 5), ("k", 3, "COPY", None, None, False, 0)]
    df = spark.createDataFrame(steps, "key string, step int, kind string, output double, expected double, available boolean, row_count int")
    targets = spark.createDataFrame([("k", 100.0, 0.0)], "key string, expected double, actual double")
    [r] = trace.locate_discrepancy(df, targets, ["key"]).collect()
    assert (r.cause, r.step) == ("OVERRIDE", 2)


def test_every_ledger_row_becomes_a_position(spark):
    day = dt.date(2024, 1, 31)
    codes = ["ASSET", "EQUITY", "INCOME", "EXPENSE", "OFF_BALANCE", "CONTRA", None, "missing"]
    ledger = spark.createDataFrame(
        [(day, str(i), "LE01", None, "PKR", "P", Decimal(10 + i)) for i in range(len(codes))] * 2,
        "fic_mis_date date, v_gl_code string, v_lv_code string, v_branch_code string, v_ccy_code string, v_prod_code string, n_amount_lcy decimal(22,3)")
    chart = spark.createDataFrame([(str(i), c, "L") for i, c in enumerate(codes[:-1])], "v_gl_code string, v_gl_head_category string, v_lob_code string")
    found = {r.v_gl_code: (r.v_data_origin, int(r.n_eop_bal), r.d_maturity_date) for r in staging.positions_from_ledger(ledger, chart).collect()}
    assert found == {
        "0": ("GL_ASSET", 10, None), "1": ("GL_EQUITY", 11, None), "2": ("GL_INCOME", 12, None), "3": ("GL_EXPENSE", 13, None),
        "4": ("GL_OFF_BALANCE", 14, day + dt.timedelta(365)), "5": ("GL_ZERO_OVERRIDE", 0, None), "6": ("GL_UNCATEGORISED", 16, None), "7": ("GL_UNMAPPED", 17, None)}
