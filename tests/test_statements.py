"""Statements, assignments, conditions and branches of routines made up for the test."""

from __future__ import annotations

import pytest

from ledgerlens.operators import lineage, statements

# Made up for the test.
ROUTINE = """BEGIN
  UPDATE A SET NOTE = 'first;
  UPDATE NOT_A_TABLE SET X = 1; -- kept' WHERE K = 1; COMMIT;
  INSERT INTO
    S.B (X, Y)
  VALUES (1, 'a,b');
  v_n := 2; /* UPDATE GONE SET X = 1; */
  IF EXTRACT(MONTH FROM d) = 12
     AND v_n > 1 THEN
    FOR r IN (SELECT X FROM B) LOOP
      DELETE FROM B WHERE X BETWEEN 1 AND v_n AND (Y = 'b' OR Y = 'c')   AND Z = 'a  AND b';
    END LOOP;
  END IF;
  INSERT INTO C (X, M) SELECT X, EXTRACT(MONTH FROM D) FROM A WHERE X > 1 union all SELECT Y, 0 FROM B
    UNION SELECT V_N, 1 FROM A WHERE Y = 1 GROUP BY Y;
  UPDATE A T SET A = (SELECT MAX(Z) FROM B WHERE B.K = T.K), B = 2 WHERE K = 3
"""
MERGE = """MERGE INTO T USING S ON (T.K = S.K) WHEN MATCHED THEN UPDATE SET T.X = DECODE(S.K, 1, 2, 3), (T.P, T.Q) = (SELECT A, B FROM D)
WHEN NOT MATCHED THEN INSERT (K, X) VALUES (S.K, NVL(S.X, 0));"""


@pytest.fixture(scope="module")
def found(spark):
    sources = spark.createDataFrame([("r.sql", ROUTINE), ("m.sql", MERGE), ("none.sql", None)], "file_path string, text string")
    return statements.extract_statements(sources).cache()


def test_spans_targets_and_surroundings(found):
    got = {r.line_start: (r.line_end, r.kind, r.target, r.sources, r.month_guard, r.in_loop, r.committed)
           for r in found.filter("file_path = 'r.sql'").collect()}
    assert got == {
        2: (3, "UPDATE", "A", [], None, False, True),
        4: (6, "INSERT", "B", [], None, False, False),
        7: (7, "ASSIGN", "V_N", [], None, False, False),
        11: (11, "DELETE", "B", [], 12, True, False),
        14: (15, "INSERT", "C", ["A", "B", "D"], None, False, False),
        16: (16, "UPDATE", "A", ["B"], None, False, False),
    }
    assert [r.error for r in found.filter("file_path = 'none.sql'").collect()] == ["file without text"]


def test_assignments(found):
    rows = lineage.column_assignments(found.filter("error IS NULL")).collect()
    got = {(r.line_start, r.column_name, r.expression) for r in rows if r.file_path == "r.sql"}
    assert got == {
        (2, "NOTE", "'first;\n  UPDATE NOT_A_TABLE SET X = 1; -- kept'"), (4, "X", "1"), (4, "Y", "'a,b'"), (7, "V_N", "2"),
        (14, "X", "X"), (14, "M", "EXTRACT(MONTH FROM D)"), (14, "X", "Y"), (14, "M", "0"), (14, "X", "V_N"), (14, "M", "1"),
        (16, "A", "(SELECT MAX(Z) FROM B WHERE B.K = T.K)"), (16, "B", "2"),
    }
    merged = {(r.column_name, r.expression, r.assignment_class) for r in rows if r.file_path == "m.sql"}
    assert merged == {
        ("X", "DECODE(S.K, 1, 2, 3)", "CONDITIONAL"), ("P", "A", "VARIABLE_REFERENCE"), ("Q", "B", "VARIABLE_REFERENCE"),
        ("K", "S.K", "DIRECT"), ("X", "NVL(S.X, 0)", "FALLBACK"),
    }


def test_conditions_per_arm(found):
    got = {(r.line_start, r.arm): (r.union_type, r.conditions)
           for r in statements.arm_conditions(found.filter("file_path = 'r.sql' AND kind <> 'ASSIGN'")).collect()}
    assert got == {
        (2, 1): (None, ["K = 1"]), (4, 1): (None, []),
        (11, 1): (None, ["X BETWEEN 1 AND v_n", "(Y = 'b' OR Y = 'c')", "Z = 'a  AND b'"]),
        (14, 1): (None, ["X > 1"]), (14, 2): ("UNION ALL", []), (14, 3): ("UNION", ["Y = 1"]), (16, 1): (None, ["K = 3"]),
    }


def test_branches(spark):
    code = """x := case when A = 'it''s' then -1 when B <= 2 then 'n'
  else DECODE ( C , 'k,1', CASE D WHEN 1 THEN 'when' END, NULL, 0, E) END; IF Q THEN NULL; ELSE y := 'CASE'; END IF;
z := CASE WHEN A = 1 AND B = 2 THEN 3 END;"""
    texts = spark.createDataFrame([("f", 1, code)], "file_path string, line_start int, code string")
    got = [tuple(r)[2:] for r in statements.expression_branches(texts).orderBy("expr_no", "branch_no").collect()]
    assert got == [
        (1, 1, 1, "A = 'it''s'", "-1", True), (1, 2, 1, "B <= 2", "'n'", False),
        (1, 3, 1, None, "DECODE ( C , 'k,1', CASE D WHEN 1 THEN 'when' END, NULL, 0, E)", False),
        (2, 1, 2, "C = 'k,1'", "CASE D WHEN 1 THEN 'when' END", False), (2, 2, 2, "C = NULL", "0", False), (2, 3, 2, None, "E", False),
        (3, 1, 2, "D = 1", "'when'", True), (4, 1, 3, "A = 1 AND B = 2", "3", False),
    ]
