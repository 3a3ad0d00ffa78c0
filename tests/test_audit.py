"""Audit of explanations made up for the test."""

from __future__ import annotations

from ledgerlens.operators import audit


def test_checks_and_confidence(spark):
    # Explanations below are made up for the test.
    texts = {
        1: ("CAP030 is computed in LOAD_A_X at line 12 as 201201110 times 0.15.", ["load_a_x"]),
        2: ("CAP030 comes from 999999999 (L12).", ["LOAD_A_X"]),
        3: ("It is computed in LOAD_A_OLD_COPY at line 3.", []),
        4: ("CAP030 probably comes from LOAD_A_X, line 12.", ["LOAD_A_X"]),
        5: ("CAP030 is scaled by 0.1 in line 12.", ["LOAD_A_X"]),
        6: ("CAP030: source not provided.", ["LOAD_A_X"]),
        7: ("CAP030: source not provided.", None),
        8: (None, None),
    }
    answers = spark.createDataFrame(
        [(n, "COLUMN_LOGIC", text, read, ["source not provided"], ["probably", "may"]) for n, (text, read) in texts.items()],
        "n_answer_id long, v_query_type string, v_answer string, routines array<string>, denials array<string>, hedges array<string>",
    )
    codes = spark.createDataFrame([("CAP030",), ("201201110",)], "code string")
    names = spark.createDataFrame([("LOAD_A_X",)], "name string")
    numbers = audit.routine_numbers(spark.createDataFrame([("load_a_x", "ln_ratio := ln_total * 0.15;")], "v_routine string, text string"))
    got = {r.n_answer_id: r for r in audit.audit_answers(answers, codes, names, numbers).collect()}
    assert {n: r.confidence for n, r in got.items()} == {1: 0.95, 2: 0.4, 3: 0.0, 4: 0.4, 5: 0.4, 6: 0.2, 7: 0.8, 8: 0.0}
    assert got[2].ungrounded_codes == ["999999999"] and got[3].unknown_routines == ["LOAD_A_OLD_COPY"]
    assert got[4].hedging and not got[1].hedging
    assert got[5].invented_numbers == ["0.1"] and got[1].invented_numbers == []
    assert got[6].contradiction and not got[7].contradiction
