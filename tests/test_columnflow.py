"""Columns followed through statements, tables and cycles; all statements are made up for the test."""

from __future__ import annotations

import pytest
from ledgerlens.plans.lineage import column_lineage
from ledgerlens.sources.warehouse import SCHEMAS


def test_columns_are_followed_over_tables_and_cycles(spark, tmp_path):
    code = "INSERT INTO B (y) SELECT a.x FROM A a;\nUPDATE C SET z = (SELECT MAX(b.y) FROM B b);\n-- INSERT INTO B (y) SELECT d.x FROM D d;\nINSERT INTO A (x) SELECT C.z FROM C;\nINSERT INTO C (z) SELECT A.x FROM A;"
    row = {"file_path": "a.sql", "v_schema": "S", "v_module": "M", "v_routine": "R", "text": code, "modified_ts": None}
    spark.createDataFrame([tuple(row[f.name] for f in SCHEMAS["sql_sources"])], SCHEMAS["sql_sources"]).write.parquet(f"{tmp_path}/sql_sources.parquet")
    found = {(r.target_table + r.source_table, r.hops) for r in column_lineage(spark, str(tmp_path)).collect()}
    assert found == {("BA", 1), ("CB", 1), ("AC", 1), ("CA", 1), ("AB", 2), ("BC", 2), ("AA", 2), ("CC", 2), ("BB", 3)}
