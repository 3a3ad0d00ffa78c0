"""Collateral, incurred losses and row evidence with results worked out by hand; all rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.capital import incurred_cva, net_collateral
from ledgerlens.operators.trace import ROUTES, row_evidence


def test_net_collateral(spark):
    rows = [
        ("d", "P", "RECEIVED", False, 100.0, "SOV", "A", 0.5),   # 100 x (1 - 0.1) = 90
        ("d", "P", "PLACED", None, 50.0, "SOV", "A", 5.0),       # -50 x (1 + 0.2) = -60
        ("d", "P", "PLACED", True, 1000.0, "SOV", "A", 0.5),     # segregated: 0
        ("d", "P", "RECEIVED", True, 5.0, "CORP", None, None),   # no haircut: 5
    ]
    columns = "fic_mis_date string, v_netting_pool_id string, direction string, segregated boolean, amount double, issuer_type string, grade string, residual_years double"
    cuts = spark.createDataFrame([("SOV", "A", "<=1", 0.1), ("SOV", "A", "<=5", 0.2)], "issuer_type string, grade string, bucket string, h double")
    found = net_collateral(spark.createDataFrame(rows, columns), cuts).first()
    assert (found.net_collateral, found.received, found.placed) == pytest.approx((35.0, 105.0, 1050.0))


def test_incurred_cva(spark):
    trades = spark.createDataFrame([(1, "A", 10.0), (2, "A", -5.0), (3, "B", 0.0), (4, None, 10.0), (5, "Z", 10.0)], "id int, v_rating_grade string, n_mtm double")
    curve = spark.createDataFrame([("A", 0.25, 0.02, 0.01), ("B", 0.25, 0.01, 0.02)], "v_rating_grade string, discount double, premium double, orig_premium double")
    found = {x.id: x.incurred_cva_loss for x in incurred_cva(trades.withColumn("n_notional", F.lit(1000.0)), curve, F.lit(0.01)).collect()}
    # 1: (10 + 10) / 1.25 x 0.02 - 10 / 1.25 x 0.01; 2: 8 x 0.02 - 8 x 0.01; 3: the premium fell; 4, 5: not on the curve.
    assert [found[1], found[2], found[3]] == pytest.approx([0.24, 0.08, 0.0])
    assert found[4] is None and found[5] is None


def test_row_evidence(spark):
    rows = spark.createDataFrame([(" ORG ", ROUTES["graph"], 5.0, 7.0, "N", " "), ("ORG", "none", 0.0, None, None, "x")],
                                 "v_data_origin string, route string, balance double, charge double, flag string, note string")
    rules = {"balance": F.lit(0.0).cast("double"), "flag": F.lit("N")}
    first, second = row_evidence(rows, rules, ["balance", "charge", "note"], ["balance", "charge"]).orderBy(F.desc("balance")).collect()
    assert first.facts == {"balance": "5.0", "charge": "7.0"}
    assert (first.changed_columns, first.untouched_amounts) == (["balance"], ["charge"])
    assert first.fix_path == "routine statement for origin ORG"
    assert second.facts == {"balance": "0.0", "note": "x"}
    assert (second.changed_columns, second.untouched_amounts) == (["flag"], ["balance", "charge"])
    assert second.fix_path == "register the origin in the catalog"
