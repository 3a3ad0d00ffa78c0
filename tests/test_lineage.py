"""Lineage operators on small routine sources built in the test.

The routines below are made up for the test; their expected statements,
table accesses, codes and calls are written out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import lineage as L
from ledgerlens.operators.statements import extract_statements

ROUTINE_A = """-- schema: calc
CREATE OR REPLACE FUNCTION CALC.ROUTINE_A (p VARCHAR2)
RETURN NUMBER AS
  ln_total NUMBER;
BEGIN
  /* reload
     the date; INSERT INTO NOT_A_TABLE */
  DELETE FROM CALC.WORK_A WHERE D = p;
  INSERT INTO WORK_A (X)
  SELECT X FROM SOURCE_T S JOIN OTHER_T O ON S.K = O.K
   WHERE S.C IN ('123456789', 'CAP030') AND S.Q = 'a;b';
  ln_total := 0; -- UPDATE FAKE_T
  IF EXTRACT(MONTH FROM p) = 12 THEN
    UPDATE WORK_A SET V = 'CAPH0015' WHERE C = '987654321';
  END IF;
  ln_total := CALC.ROUTINE_B(p);
  RETURN 1;
END;
"""

ROUTINE_B = """CREATE OR REPLACE FUNCTION CALC.ROUTINE_B (p VARCHAR2)
RETURN NUMBER AS
BEGIN
  MERGE INTO WORK_B T USING (SELECT X FROM WORK_A) S ON (T.X = S.X)
  WHEN MATCHED THEN UPDATE SET T.Y = CASE WHEN S.X = 'CAP001' THEN 1 END;
  INSERT INTO WORK_A (X) SELECT X FROM WORK_B;
  RETURN CALC.ROUTINE_A(p) + CALC.MISSING_HELPER(p);
END;
"""

ROUTINE_C = """BEGIN
  UPDATE WORK_C SET X = 1
"""


@pytest.fixture(scope="module")
def sources(spark):
    ts = dt.datetime(2024, 1, 1)
    rows = [
        ("m/functions/ROUTINE_A.sql", "RAW", "M", "ROUTINE_A", ROUTINE_A, ts),
        ("m/functions/ROUTINE_B.sql", "RAW", "M", "ROUTINE_B", ROUTINE_B, ts),
        ("m/functions/ROUTINE_C.SQL", "RAW", "M", "ROUTINE_C", ROUTINE_C, ts),
    ]
    schema = "file_path string, v_schema string, v_module string, v_routine string, text string, modified_ts timestamp"
    return spark.createDataFrame(rows, schema)


def test_source_lines_keep_text_and_drop_trailing_piece(sources):
    rows = L.source_lines(sources).collect()
    a = sorted((r.line_no, r.line) for r in rows if r.routine == "ROUTINE_A")
    assert len(a) == ROUTINE_A.count("\n")
    assert a[0] == (1, "-- schema: calc")
    assert {r.schema for r in rows if r.routine == "ROUTINE_A"} == {"CALC"}
    assert {r.schema for r in rows if r.routine == "ROUTINE_B"} == {"RAW"}
    assert {r.routine for r in rows} == {"ROUTINE_A", "ROUTINE_B", "ROUTINE_C"}


def test_comments_are_blanked_but_quotes_kept(sources):
    lines = {(r.v_routine, r.line_no): r.code for r in L.code_lines(sources).collect()}
    assert lines[("ROUTINE_A", 7)].strip() == ""
    assert "NOT_A_TABLE" not in lines[("ROUTINE_A", 7)]
    assert "'a;b'" in lines[("ROUTINE_A", 11)]
    assert "FAKE_T" not in lines[("ROUTINE_A", 12)]
    assert len(lines[("ROUTINE_A", 12)]) == len(ROUTINE_A.split("\n")[11])


def test_statements(sources):
    got = {(r.file_path.split("/")[-1], r.line_start): r for r in extract_statements(sources).collect()}
    a = {k[1]: v for k, v in got.items() if k[0].startswith("ROUTINE_A")}
    assert (a[8].kind, a[8].target, a[8].line_end, a[8].sources) == ("DELETE", "WORK_A", 8, [])
    assert (a[9].kind, a[9].target, a[9].line_end) == ("INSERT", "WORK_A", 11)
    assert a[9].sources == ["OTHER_T", "SOURCE_T"]
    assert (a[12].kind, a[12].target) == ("ASSIGN", "LN_TOTAL")
    assert a[14].kind == "UPDATE" and a[14].month_guard == 12
    assert a[9].month_guard is None and a[16].month_guard is None
    assert a[16].sources == []
    b = {k[1]: v for k, v in got.items() if k[0].startswith("ROUTINE_B")}
    assert (b[4].kind, b[4].target, b[4].line_end, b[4].sources) == ("MERGE", "WORK_B", 5, ["WORK_A"])
    c = [v for k, v in got.items() if k[0].startswith("ROUTINE_C")]
    # A statement that never ends reaches to the last line.
    assert [(r.kind, r.target, r.line_end) for r in c] == [("UPDATE", "WORK_C", 2)]


def test_table_access_and_edges(sources):
    acc = {(r.table_name, r.v_routine, r.line_no, r.role) for r in L.table_access(L.code_lines(sources)).collect()}
    assert ("WORK_A", "ROUTINE_A", 8, "write") in acc
    assert ("WORK_A", "ROUTINE_A", 8, "read") not in acc
    assert ("SOURCE_T", "ROUTINE_A", 10, "read") in acc and ("OTHER_T", "ROUTINE_A", 10, "read") in acc
    assert ("WORK_A", "ROUTINE_B", 4, "read") in acc and ("WORK_B", "ROUTINE_B", 4, "write") in acc
    assert not any(t in ("NOT_A_TABLE", "FAKE_T") for t, *_ in acc)
    edges = {tuple(r) for r in L.lineage_edges(L.table_access(L.code_lines(sources))).collect()}
    assert ("ROUTINE_A", "ROUTINE_B", "WORK_A") in edges
    assert ("ROUTINE_B", "ROUTINE_B", "WORK_B") in edges
    assert ("ROUTINE_B", "ROUTINE_B", "WORK_A") in edges


def test_dependency_levels_with_cycle(spark):
    edges = spark.createDataFrame(
        [("A", "B"), ("B", "C"), ("A", "C"), ("D", "E"), ("E", "D"), ("E", "F"), ("A", "A")], "src string, dst string"
    )
    routines = spark.createDataFrame([(r,) for r in "ABCDEFG"], "routine string")
    got = {r.routine: (r.level, r.in_cycle, r.rank) for r in L.rank_levels(L.dependency_levels(edges, routines)).collect()}
    assert got["A"] == (0, False, 1) and got["G"] == (0, False, 2)
    assert got["B"] == (1, False, 3) and got["C"] == (2, False, 4)
    assert got["D"][:2] == (None, True) and got["F"][:2] == (None, True)
    assert got["F"][2] == 7


def test_literal_roles(sources):
    got = {(r.code, r.line_no, r.role) for r in L.literal_index(L.code_lines(sources)).collect() if r.v_routine == "ROUTINE_A"}
    assert ("123456789", 11, "in_list_member") in got and ("CAP030", 11, "in_list_member") in got
    assert ("987654321", 14, "filter") in got
    assert ("CAPH0015", 14, "other") in got
    b = {(r.code, r.role) for r in L.literal_index(L.code_lines(sources)).collect() if r.v_routine == "ROUTINE_B"}
    assert b == {("CAP001", "case_when_source")}


def test_call_paths(sources):
    calls = L.call_edges(L.code_lines(sources))
    assert {tuple(r) for r in calls.collect()} == {
        ("ROUTINE_A", "ROUTINE_B"), ("ROUTINE_B", "ROUTINE_A"), ("ROUTINE_B", "MISSING_HELPER"),
    }
    known = sources.selectExpr("v_routine AS routine")
    got = {(r.caller, r.callee): (r.depth, r.status) for r in L.call_paths(calls, known).collect()}
    assert got[("ROUTINE_A", "ROUTINE_B")] == (1, "resolved")
    assert got[("ROUTINE_A", "ROUTINE_A")] == (2, "circular")
    assert got[("ROUTINE_A", "MISSING_HELPER")] == (2, "not_found")
    assert got[("ROUTINE_B", "MISSING_HELPER")] == (1, "not_found")
    assert got[("ROUTINE_B", "ROUTINE_A")] == (1, "resolved")
    assert got[("ROUTINE_B", "ROUTINE_B")] == (2, "circular")
    assert len(got) == 6
