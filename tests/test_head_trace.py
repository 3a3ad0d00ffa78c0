"""Proof chains and discrepancy location of heads across runs.

Head amounts are made up for the test: three runs compute the same date and
entity; CAP001 changes in run 3, CAP002 is absent from run 2 but unchanged,
CAP003 is absent from run 2 and changed by run 3.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from ledgerlens.operators import trace as V
from ledgerlens.plans import capital_heads as C
from ledgerlens.sources.warehouse import SCHEMAS


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("runs"))
    rows = [(1, "CAP001", 100), (2, "CAP001", 100), (3, "CAP001", 120),
            (1, "CAP002", 50), (2, "CAP009", 1), (3, "CAP002", 50),
            (1, "CAP003", 10), (3, "CAP003", 30)]
    full = [(i, h, run, 20240331, 1, 1, 1, 0, Decimal(a)) for i, (run, h, a) in enumerate(rows)]
    spark.createDataFrame(full, SCHEMAS["acct_heads"]).write.parquet(os.path.join(d, "acct_heads.parquet"))
    spark.createDataFrame([], SCHEMAS["sql_sources"]).write.parquet(os.path.join(d, "sql_sources.parquet"))
    return d


def test_locate_discrepancy(spark, base):
    got = {r.v_std_acct_head_id: r for r in C.locate_discrepancy(spark, base).collect()}
    a = got["CAP001"]
    assert (a.cause, a.step, a.delta, a.percent) == ("UNKNOWN", 3, pytest.approx(-20.0), pytest.approx(-20.0))
    assert got["CAP002"].cause == "NONE" and got["CAP002"].delta == 0.0
    assert (got["CAP003"].cause, got["CAP003"].step) == ("MISSING_DATA", 2)


def test_proof_chain(spark, base):
    rows = sorted((r.step, r.input, r.expectation, r.output, r.confidence, r.delta)
                  for r in C.proof_chain(spark, base).collect() if r.v_std_acct_head_id == "CAP001")
    assert [r[:4] for r in rows] == [(1, None, None, 100.0), (2, 100.0, 100.0, 100.0), (3, 100.0, 100.0, 120.0)]
    assert {r[4] for r in rows} == {1.0} and {r[5] for r in rows} == {20.0}
    conf = {r.confidence for r in C.proof_chain(spark, base).collect() if r.v_std_acct_head_id == "CAP003"}
    assert conf == {0.6667}


def test_only_stored_values_are_put_in_order(spark):
    # Made up for the test: one value among 1,000 runs without data.
    steps = spark.range(1, 1001).selectExpr(
        "1 as head", "id as step", "'COPY' as kind", "if(id = 500, 7d, null) as output", "cast(null as double) as expected",
        "id = 500 as available", "int(id = 500) as row_count").checkpoint()
    found = V.locate_discrepancy(steps, spark.sql("select 1 as head, 5d as expected, 7d as actual"), ["head"])
    assert [(r.cause, r.step, r.delta) for r in found.collect()] == [("MISSING_DATA", 1, -2.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull(output" in plan[plan.index("Window"):]
