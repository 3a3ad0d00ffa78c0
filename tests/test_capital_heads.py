"""Capital-head formulas on small head tables with hand-computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlens.operators import heads as H
from ledgerlens.sources.warehouse import HEAD_SCOPE, SCHEMAS


def _heads(spark, rows):
    """rows: (run, head, group, amount); one date, entity, GAAP and forecast.

    The head amounts are made up for the test.
    """
    full = [(1, h, run, 20240331, 1, g, 1, 0, None if a is None else Decimal(str(a))) for run, h, g, a in rows]
    return spark.createDataFrame(full, SCHEMAS["acct_heads"])


def test_waterfall_golden(spark):
    heads = _heads(spark, [(1, "G0", 1, 100), (1, "G1", 1, 10), (1, "G2", 1, 5),
                           (1, "D0", 1, 20), (1, "D1", 1, 8), (1, "D2", 2, 12)])
    per = H.head_values(heads, HEAD_SCOPE, ["G0", "G1", "G2", "D0", "D1", "D2"])
    r = H.capital_waterfall(per, ["G0", "G1", "G2"], ["D0", "D1", "D2"]).collect()[0]
    # T2 shortfall 7 falls on AT1 (10 - 8 - 7 < 0, shortfall 5), then on CET1.
    assert (r.net_cet1, r.net_at1, r.net_t2) == (Decimal(75), Decimal(0), Decimal(0))


def test_threshold_golden(spark):
    heads = _heads(spark, [(1, "C", 1, 1000), (1, "I1", 1, 150), (1, "I2", 2, 50)])
    per = H.head_values(heads, HEAD_SCOPE, ["C", "I1", "I2"])
    # Items capped at 10% of CET1: 100 and 50. With an aggregate limit of 120
    # they are kept pro rata at 80 and 40: 80 deducted, 120 weighted at 2.5.
    r = H.threshold_deductions(per, "C", ["I1", "I2"], aggregate_cap=0.12).collect()[0]
    assert r.deducted == pytest.approx(80.0) and r.rwa == pytest.approx(300.0)
    # With the default 15% limit (150) both capped items are kept in full.
    r = H.threshold_deductions(per, "C", ["I1", "I2"]).collect()[0]
    assert r.deducted == pytest.approx(50.0) and r.rwa == pytest.approx(375.0)


def test_ratios_guard_zero_rwa(spark):
    heads = _heads(spark, [(1, "C", 1, 10), (1, "R", 1, 0), (2, "C", 1, 10), (2, "A", 1, 5), (2, "R", 1, 100)])
    per = H.head_values(heads, HEAD_SCOPE, ["C", "A", "T", "R"])
    got = {r.n_run_skey: r for r in H.capital_ratios(per, "C", "A", "T", "R").collect()}
    assert got[1].cet1_ratio == 0.0 and got[1].total_ratio == 0.0
    assert got[2].cet1_ratio == pytest.approx(0.10) and got[2].tier1_ratio == pytest.approx(0.15)


def test_derived_heads_keep_signs_and_presence(spark):
    from pyspark.sql import functions as F

    heads = _heads(spark, [(1, "A", 1, 5), (1, "B", 1, 7), (1, "A", 2, None), (1, "S", 1, 2), (1, "S", 3, -5),
                           (1, "C", 1, 3), (1, "D", 1, 9)])
    formulas = {
        "D1": (H.value("A") - H.value("B"), ["A", "B"]),
        "D2": (F.greatest(H.value("C") - H.value("D"), F.lit(0).cast(H.WORK)), ["C", "D"]),
    }
    got = {(r.head, r.n_cap_comp_group_skey): r.amount
           for r in H.derive_heads(heads, HEAD_SCOPE, formulas, {"D3": "S"}).collect()}
    assert got[("D1", 1)] == Decimal(-2)
    assert got[("D1", 2)] == Decimal(0)
    assert got[("D2", 1)] == Decimal(0)
    assert got[("D3", None)] == Decimal(-3)
    assert ("D2", 2) not in got and ("D1", 3) not in got


def test_decimal_places_survive(spark):
    heads = _heads(spark, [(1, "A", 1, "0.00000000001"), (1, "B", 1, "12345678901234567.00000000002")])
    per = H.head_values(heads, HEAD_SCOPE, ["A", "B"])
    r = per.select((H.value("B") - H.value("A")).cast(H.OUT).alias("d")).collect()[0]
    assert r.d == Decimal("12345678901234567.00000000001")
