"""Lineage jobs built by purpose, on two routines made up for the test.

LOAD_X loads STAGE_T from SRC_T; CALC_Y derives head CAP500 from STAGE_T and
copies amounts on to OUT_T. Expected results are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerlens.plans import lineage
from ledgerlens.sources.warehouse import SCHEMAS

LOAD_X = """BEGIN
  ln_rate := 0.15;
  ln_base := ln_rate * 2;
  INSERT INTO STAGE_T (V_CODE, N_AMT, N_RATE) SELECT S.V_CODE, NVL(S.N_AMT, 0), ln_base FROM SRC_T S;
  UPDATE STAGE_T SET N_AMT = N_AMT * 2 WHERE V_CODE = '123456789';
  UPDATE STAGE_T SET V_DATA_ORIGIN = 'LOAD_X_TAG', F_EXPOSURE_ENABLED_IND = 'N' WHERE V_GL_CODE = '190000001';
END;
"""

CALC_Y = """BEGIN
  MERGE INTO HEAD_T T USING (SELECT X.V_LV_CODE,
    SUM(CASE WHEN X.V_GL_CODE = '111111111' THEN X.N_AMT END) AS A1,
    SUM(CASE WHEN X.V_GL_CODE = '222222222' THEN X.N_AMT END) AS A2 FROM STAGE_T X GROUP BY X.V_LV_CODE) S
  ON (T.V_LV_CODE = S.V_LV_CODE AND T.V_STD_ACCT_HEAD_ID = 'CAP500')
  WHEN MATCHED THEN UPDATE SET T.N_STD_ACCT_HEAD_AMT = S.A1 - S.A2;
  INSERT INTO OUT_T (N_AMT) SELECT N_AMT FROM STAGE_T;
END;
"""


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("corpus"))
    ts = dt.datetime(2024, 1, 1)
    spark.createDataFrame(
        [("m/LOAD_X.sql", "STG", "M", "LOAD_X", LOAD_X, ts), ("m/CALC_Y.sql", "CAP", "M", "CALC_Y", CALC_Y, ts)],
        SCHEMAS["sql_sources"],
    ).write.parquet(os.path.join(d, "sql_sources.parquet"))
    spark.createDataFrame(
        [("B1", "P1", ["P1"], 1, "LOAD_X", True), ("B1", "P1", ["P1"], 2, "CALC_Y", True)], SCHEMAS["batch_tasks"]
    ).write.parquet(os.path.join(d, "batch_tasks.parquet"))
    return d


def test_column_assignments(spark, base):
    got = {(r.v_routine, r.line_start, r.column_name): (r.expression, r.assignment_class)
           for r in lineage.column_assignments(spark, base).collect()}
    assert got[("LOAD_X", 2, "LN_RATE")] == ("0.15", "DIRECT")
    assert got[("LOAD_X", 3, "LN_BASE")] == ("ln_rate * 2", "ARITHMETIC")
    assert got[("LOAD_X", 4, "V_CODE")] == ("S.V_CODE", "DIRECT")
    assert got[("LOAD_X", 4, "N_AMT")] == ("NVL(S.N_AMT, 0)", "FALLBACK")
    assert got[("LOAD_X", 4, "N_RATE")] == ("ln_base", "VARIABLE_REFERENCE")
    assert got[("LOAD_X", 5, "N_AMT")] == ("N_AMT * 2", "ARITHMETIC")
    assert got[("LOAD_X", 6, "V_DATA_ORIGIN")] == ("'LOAD_X_TAG'", "DIRECT")
    assert got[("CALC_Y", 2, "N_STD_ACCT_HEAD_AMT")] == ("S.A1 - S.A2", "ARITHMETIC")
    assert got[("CALC_Y", 7, "N_AMT")] == ("N_AMT", "VARIABLE_REFERENCE")


def test_head_formula_and_owner(spark, base):
    [h] = lineage.head_derivations(spark, base).collect()
    assert (h.head, h.left_code, h.operator, h.right_code, h.v_routine) == ("CAP500", "111111111", "-", "222222222", "CALC_Y")
    owners = {r.code: (r.routine, r.reason) for r in lineage.code_owner(spark, base).collect()}
    assert owners["CAP500"] == ("CALC_Y", "derivation_target")
    assert owners["111111111"] == ("CALC_Y", "case_when_source")
    assert owners["123456789"] == ("LOAD_X", "filter")


def test_mined_catalog(spark, base):
    got = {(r.kind, r.value) for r in lineage.origin_catalog_mining(spark, base).collect()}
    assert ("routine_origin", "LOAD_X_TAG") in got
    assert ("blocked_code", "190000001") in got
    assert not any(k == "zero_override" for k, _ in got)
    assert ("feed_origin", "CORE_LOANS") in got


def test_upstream_variables(spark, base):
    got = {(r.v_routine, r.variable): r.depth for r in lineage.upstream_variables(spark, base).collect()}
    assert got == {("LOAD_X", "LN_BASE"): 1, ("LOAD_X", "LN_RATE"): 2}


def test_table_catalog(spark, base):
    got = {(r.table_name, r.column_name): r.schemas for r in lineage.table_catalog(spark, base).collect()}
    assert {c for t, c in got if t == "STAGE_T"} == {"V_CODE", "N_AMT", "N_RATE", "V_DATA_ORIGIN", "F_EXPOSURE_ENABLED_IND"}
    assert got[("HEAD_T", "N_STD_ACCT_HEAD_AMT")] == ["CAP"]
    assert got[("OUT_T", "N_AMT")] == ["CAP"]


def test_owners_and_ambiguous_columns(spark, tmp_path):
    # Made up for the test.
    texts = {
        "A": "INSERT INTO ONE_T (ONE_ID, N_AMT, N_OWN) SELECT 1, 2, 3 FROM S;\nUPDATE cap.TWO_T SET TWO_CODE = '1', N_AMT = 2;\n",
        "B": "INSERT /* into x.y */ INTO CAP.ONE_T (ONE_ID) SELECT 1 FROM S;\nUPDATE BARE_T SET N_OWN = 2;\n"}
    rows = [(f"m/{k}.sql", "STG", "M", k, text, dt.datetime(2024, 1, 1)) for k, text in texts.items()]
    spark.createDataFrame(rows, SCHEMAS["sql_sources"]).write.parquet(str(tmp_path / "sql_sources.parquet"))
    owners = {(r.table_name, r.column_name): r.schemas for r in lineage.table_catalog(spark, str(tmp_path)).collect()}
    assert owners == {
        ("ONE_T", "ONE_ID"): ["CAP", "STG"], ("ONE_T", "N_AMT"): ["STG"], ("ONE_T", "N_OWN"): ["STG"],
        ("TWO_T", "TWO_CODE"): ["CAP"], ("TWO_T", "N_AMT"): ["CAP"], ("BARE_T", "N_OWN"): ["STG"]}
    found = {(r.kind, r.name): (r.members, r.identifiers) for r in lineage.ambiguous_columns(spark, str(tmp_path)).collect()}
    # N_OWN is on two tables too, but only one of them has an identifier.
    assert found == {("column", "N_AMT"): (["ONE_T", "TWO_T"], ["ONE_ID", "TWO_CODE"]), ("table", "ONE_T"): (["CAP", "STG"], [])}


def test_column_trace_and_collapse(spark, base):
    steps = sorted((r.step, r.v_routine, r.line_start, r.via)
                   for r in lineage.column_trace(spark, base).collect() if r.name == "N_AMT")
    assert steps == [(1, "LOAD_X", 4, "direct"), (2, "LOAD_X", 5, "direct"),
                     (3, "CALC_Y", 2, "hop"), (4, "CALC_Y", 7, "direct")]
    tables = sorted((r.name, r.step, r.v_routine, r.line_start, r.via)
                    for r in lineage.column_trace(spark, base).collect() if r.traced == "table" and r.name != "HEAD_T")
    assert tables == [("OUT_T", 1, "CALC_Y", 7, "direct"), ("STAGE_T", 1, "LOAD_X", 4, "direct"), ("STAGE_T", 2, "LOAD_X", 5, "direct"),
                      ("STAGE_T", 3, "LOAD_X", 6, "direct"), ("STAGE_T", 4, "CALC_Y", 2, "hop"), ("STAGE_T", 5, "CALC_Y", 7, "hop")]
    collapsed = sorted((r.step, r.v_routine, r.n_steps, r.passthrough)
                       for r in lineage.passthrough_collapse(spark, base).collect() if r.column_name == "N_AMT")
    assert collapsed == [(1, "LOAD_X", 1, False), (2, "LOAD_X", 1, False), (3, "CALC_Y", 2, True)]


def test_variable_line_trace(spark, base):
    rows = lineage.variable_line_trace(spark, base).collect()
    got = {(r.seed, r.line_no): (r.operation, r.sets, r.aliases) for r in rows if r.v_routine == "LOAD_X"}
    assert got[("LN_RATE", 2)] == ("ASSIGN", True, ["LN_RATE"])
    assert got[("LN_RATE", 3)] == ("ASSIGN", True, ["LN_BASE", "LN_RATE"])
    assert got[("LN_RATE", 4)] == ("INSERT", True, ["LN_BASE", "N_RATE"])
    assert ("LN_BASE", 2) not in got
    assert {r.v_routine for r in rows} == {"LOAD_X"}


def test_mined_branches(spark, tmp_path):
    text = """INSERT INTO T (N_BAL, V_DATA_ORIGIN) SELECT DECODE(V_GL_CODE, '123456789', 0, N_BAL),
  CASE WHEN N_BAL < 0 THEN 'NEG_TAG' ELSE V_DATA_ORIGIN END FROM S;"""  # made up for the test
    spark.createDataFrame([("f", "S", "M", "R", text, dt.datetime(2024, 1, 1))], SCHEMAS["sql_sources"]).write.parquet(str(tmp_path / "sql_sources.parquet"))
    got = {(r.kind, r.value, r.v_routine) for r in lineage.origin_catalog_mining(spark, str(tmp_path)).collect() if r.kind != "feed_origin"}
    assert got == {("zero_override", "123456789", "R"), ("routine_origin", "NEG_TAG", "R")}


# Made up for the test: one variable name in two routines, and a chain of twelve variables.
TWO = {
    "A": "BEGIN\n  v_x := 1;\n  -- v_x is old\n  IF v_x > 0 THEN\n  v_y := v_x;\n  END IF;\nEND;\n" + " " * 40,
    "B": "BEGIN\n  v_x := 2;\n  v_z := v_x;\nEND;\n" + " " * 40,
    "C": "BEGIN\n  v_12 := 4;\n  v_12 := 5;\n" + "".join(f"  v_{k} := v_{k + 1};\n" for k in range(11, 0, -1)) + "  UPDATE T SET N = v_1;\nEND;\n",
}


@pytest.fixture(scope="module")
def two(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("variables"))
    rows = [(f"m/{k}.sql", "S", "M", k, text, dt.datetime(2024, 1, 1)) for k, text in TWO.items()]
    spark.createDataFrame(rows, SCHEMAS["sql_sources"]).write.parquet(os.path.join(d, "sql_sources.parquet"))
    return d


def test_variables_stay_in_their_routine(spark, two):
    got = {(r.v_routine, r.line_no): (r.operation, r.aliases) for r in lineage.variable_line_trace(spark, two).collect() if r.seed == "V_X"}
    assert got == {
        ("A", 2): ("ASSIGN", ["V_X"]), ("A", 3): ("COMMENT", ["V_X"]), ("A", 4): ("CONTROL", ["V_X"]), ("A", 5): ("ASSIGN", ["V_X", "V_Y"]),
        ("B", 2): ("ASSIGN", ["V_X"]), ("B", 3): ("ASSIGN", ["V_X", "V_Z"])}


def test_variables_are_followed_through_every_way_to_set_them(spark, tmp_path):
    # Made up for the test.
    text = """CREATE FUNCTION F (p_in NUMBER) RETURN NUMBER AS
  v_start NUMBER(10, 2) := p_in * 2;
BEGIN
  SELECT SUM(N_AMT * v_start), MAX(N_KEY)
    INTO v_sum, v_key FROM T WHERE N_KEY > 0;
  IF v_sum > 0 THEN v_out := v_sum; END IF;
  INSERT INTO U (N_OUT) SELECT v_out FROM T;
END;
"""
    spark.createDataFrame([("f", "S", "M", "R", text, dt.datetime(2024, 1, 1))], SCHEMAS["sql_sources"]).write.parquet(str(tmp_path / "sql_sources.parquet"))
    got = {(r.seed, r.line_no): (r.operation, r.sets, r.aliases) for r in lineage.variable_line_trace(spark, str(tmp_path)).collect()}
    assert {seed for seed, _ in got} == {"V_START", "V_SUM", "V_KEY", "V_OUT"}
    assert got[("V_START", 2)] == ("CONTROL", True, ["V_START"])
    assert got[("V_START", 5)] == ("SELECT", True, ["V_SUM"])
    assert got[("V_START", 7)] == ("INSERT", True, ["N_OUT", "V_OUT"])
    assert [line for seed, line in sorted(got) if seed == "V_KEY"] == [5]
    assert got[("V_SUM", 6)] == ("ASSIGN", True, ["V_OUT", "V_SUM"])


def test_upstream_variables_follow_long_chains(spark, two):
    got = {r.variable: (r.depth, r.assigned_at) for r in lineage.upstream_variables(spark, two).collect() if r.v_routine == "C"}
    # The first value of the last variable is overwritten before anything reads it.
    assert got == {f"V_{k}": (k, [15 - k]) for k in range(1, 13)}
