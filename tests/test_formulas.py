"""Heads recomputed from formulas that build on each other; all amounts are made up for the test."""

from __future__ import annotations

import os
from decimal import Decimal

from ledgerlens.operators.formulas import recalculate
from ledgerlens.plans import capital_heads
from ledgerlens.sources.warehouse import SCHEMAS

TERMS = "head string, code string, factor int"


def test_each_wrong_value_gets_its_cause(spark):
    terms = [("net", "gross", 1), ("net", "cost", -1), ("rest", "net", 1), ("rest", "tax", -1), ("copy", "rest", 1),
             ("x", "y", 1), ("y", "x", 1), ("below", "x", 1), ("below", "tax", -1), ("same", "tax", 1), ("same", "tax", -1)]
    stored = {
        1: {"gross": 100, "cost": 30, "tax": 5, "net": 70, "rest": 65, "copy": 65, "same": 0, "below": 1},
        2: {"gross": 100, "cost": 30, "tax": 5, "net": 0, "rest": -5, "copy": 60},
        3: {"gross": 100, "net": 90, "rest": 100, "x": 3},
        4: {"other": 1},
    }
    rows = [(scope, head, Decimal(v)) for scope, heads in stored.items() for head, v in heads.items()]
    found = recalculate(spark.createDataFrame(rows, "scope int, head string, stored decimal(38,11)"), ["scope"], spark.createDataFrame(terms, TERMS)).collect()
    number = lambda x: None if x is None else int(x)
    assert {(r.scope, r["head"]): (number(r.stored), number(r.expected), r.status) for r in found} == {
        (1, "net"): (70, 70, "match"), (1, "rest"): (65, 65, "match"), (1, "copy"): (65, 65, "match"), (1, "same"): (0, 0, "match"), (1, "below"): (1, None, "cycle"),
        (2, "net"): (0, 70, "override"), (2, "rest"): (-5, 65, "operand"), (2, "copy"): (60, 65, "calculation"), (2, "same"): (None, 0, "missing"), (2, "below"): (None, None, "cycle"),
        (3, "net"): (90, 100, "calculation"), (3, "rest"): (100, 100, "match"), (3, "copy"): (None, 100, "missing"),
        (3, "x"): (3, None, "cycle"), (3, "y"): (None, None, "cycle"), (3, "below"): (None, None, "cycle"),
    }


def merge(head: str, left: str, right: str) -> str:
    """A made-up statement that computes one head."""
    return f"""  MERGE INTO FACTS T USING (SELECT SUM(CASE WHEN X.CODE = '{left}' THEN X.AMT END) AS A1,
    SUM(CASE WHEN X.CODE = '{right}' THEN X.AMT END) AS A2 FROM WORK X) S
  ON (T.V_STD_ACCT_HEAD_ID = '{head}')
  WHEN MATCHED THEN UPDATE SET T.N_STD_ACCT_HEAD_AMT = S.A1 - S.A2;"""


def test_an_override_and_a_wrong_calculation_are_located(spark, tmp_path):
    amounts = {"CAP001": 100, "CAP002": 40, "CAP003": 0, "CAP004": 75, "CAP005": 60}
    heads = [(i, head, 1, 20240331, 1, 1, 1, 0, Decimal(v)) for i, (head, v) in enumerate(amounts.items())]
    spark.createDataFrame(heads, SCHEMAS["acct_heads"]).write.parquet(f"{tmp_path}/acct_heads.parquet")
    code = "\n".join([merge("CAP003", "CAP001", "CAP002"), merge("CAP004", "CAP001", "CAP002"), merge("CAP005", "CAP001", "CAP002"), merge("CAP009", "CAP001", "CAP002"),
                      merge("CAP005", "CAP002", "CAP001")])
    kinds = {f.name: f.dataType for f in SCHEMAS["sql_sources"]}
    row = {"file_path": "a.sql", "v_schema": "S", "v_module": "M", "v_routine": "R", "text": code, "modified_ts": None}
    spark.createDataFrame([tuple(row[c] for c in kinds)], SCHEMAS["sql_sources"]).write.parquet(f"{tmp_path}/sql_sources.parquet")

    found = {r["head"]: (int(r.stored), int(r.expected), r.status) for r in capital_heads.recalculate_heads(spark, str(tmp_path)).collect()}
    assert found == {"CAP003": (0, 60, "override"), "CAP004": (75, 60, "calculation"), "CAP005": (60, 60, "match")}
    located = {r.v_std_acct_head_id: (r.cause, r.step, r.delta) for r in capital_heads.locate_discrepancy(spark, os.fspath(tmp_path)).collect()}
    assert located == {"CAP001": ("NONE", None, 0.0), "CAP002": ("NONE", None, 0.0), "CAP003": ("OVERRIDE", 1, 60.0), "CAP004": ("CALCULATION", 1, -15.0), "CAP005": ("NONE", None, 0.0)}
    proof = {r.v_std_acct_head_id: (r.expectation, r.output) for r in capital_heads.proof_chain(spark, str(tmp_path)).collect()}
    assert proof["CAP003"] == (60.0, 0.0) and proof["CAP004"] == (60.0, 75.0)
