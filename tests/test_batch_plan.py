"""Waves, cycles and late inputs of one batch whose routines are made up for the test."""

from __future__ import annotations

from ledgerlens.plans.batches import batch_run_plan
from ledgerlens.sources.warehouse import SCHEMAS

CODE = {
    "LOAD": "INSERT INTO RAW (A) SELECT X.A FROM FEED X;",
    "CLEAN": "INSERT INTO GOOD (A) SELECT R.A FROM RAW R;",
    "FIX": "INSERT INTO RAW (A) SELECT G.A FROM GOOD G;",
    "REPORT": "INSERT INTO OUT (A) SELECT G.A FROM GOOD G;",
    "MAIN": "BEGIN\n  S.report(1);\nEND;",
    "ALONE": "UPDATE OWN SET A = 1;",
}
TASKS = [("LOAD", 5, True), ("CLEAN", 2, True), ("CLEAN", 9, True), ("FIX", 1, True), ("REPORT", 2, True), ("MAIN", 1, True), ("ALONE", 1, False), ("GONE", 1, True)]


def test_run_plan(spark, tmp_path):
    files = [{"file_path": f"{name}.sql", "v_schema": "S", "v_module": "M", "v_routine": name, "text": text, "modified_ts": None} for name, text in CODE.items()]
    spark.createDataFrame([tuple(f[c.name] for c in SCHEMAS["sql_sources"]) for f in files], SCHEMAS["sql_sources"]).write.parquet(f"{tmp_path}/sql_sources.parquet")
    tasks = [{"v_batch": "B", "v_process": "P", "path": ["P"], "n_position": at, "v_routine": name, "f_active": active} for name, at, active in TASKS]
    spark.createDataFrame([tuple(t[c.name] for c in SCHEMAS["batch_tasks"]) for t in tasks], SCHEMAS["batch_tasks"]).write.parquet(f"{tmp_path}/batch_tasks.parquet")
    found = {r.v_routine: (r.wave, r.cycle, r.late_inputs) for r in batch_run_plan(spark, str(tmp_path)).collect()}
    assert found == {
        "LOAD": (1, None, []), "CLEAN": (2, "CLEAN", ["LOAD"]), "FIX": (2, "CLEAN", []),
        "REPORT": (3, None, ["CLEAN"]), "MAIN": (4, None, [])}
