"""Month-end and batch jobs on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.plans import batches, month_end
from ledgerlens.sources.warehouse import SCHEMAS


def save(spark, folder, table, rows):
    schema = SCHEMAS[table]
    filled = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(filled, schema).write.parquet(f"{folder}/{table}.parquet")


def test_operational_risk_of_three_years(spark, tmp_path):
    at = {"v_lv_code": "LE01", "v_gaap_code": "G", "v_lob_code": "RTB"}
    years = {2020: 999, 2021: 100, 2022: -50, 2023: 300, 2024: 999}
    rows = [at | {"fic_mis_date": day, "d_financial_year": dt.date(y, 12, 31), "n_annual_gross_income": Decimal(v)}
            for day in (dt.date(2024, 6, 30), dt.date(2023, 12, 31)) for y, v in years.items()]
    save(spark, tmp_path, "ops_income", rows)
    for r in month_end.operational_risk_capital(spark, str(tmp_path)).collect():
        assert (r.basic_charge, r.standard_charge, r.rwa) == pytest.approx((30, 16, 375))


def test_downstream_ends_at_cycles(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("A", "A"), ("A", "C")], "writer string, reader string")
    tasks = spark.createDataFrame([("T2", "C", True), ("T1", "C", True), ("T1", "D", False)], "v_batch string, v_routine string, f_active boolean")
    starts = spark.createDataFrame([("A",), ("D",), ("A",)], "changed string")
    got = {tuple(r)[:3]: r.batches for r in batches.change_impact(edges, starts, tasks).collect()}
    assert got == {("A", "B", 1): [], ("A", "C", 1): ["T1", "T2"], ("A", "D", 2): []}


def test_staging_passes_ledger_changes_on(spark, tmp_path):
    day = dt.date(2024, 12, 31)
    key = {"fic_mis_date": day, "v_lv_code": "LE01"}
    entry = key | {"v_gl_code": "150000000", "v_branch_code": "B", "v_ccy_code": "USD", "v_gaap_code": "G", "v_prod_code": "LOAN"}
    save(spark, tmp_path, "gl_data", [entry | {"n_amount_lcy": Decimal(5)}, entry | {"n_amount_lcy": Decimal(7)}])
    save(spark, tmp_path, "coa_details", [{"v_gl_code": "150000000", "v_gl_head_category": "ASSET"}])
    save(spark, tmp_path, "capital_ranges", [
        {"v_cap_head_cd": "CAPH001", "v_lv_code": "LE01", "v_from_gl_code": "1", "v_to_gl_code": "2", "n_balance": Decimal(1)},
        {"v_cap_head_cd": "CAPH013", "v_lv_code": "LE01"}])
    save(spark, tmp_path, "product_positions", [key | {"f_past_due_flag": "Y ", "n_provision_shortfall": Decimal(4)}])
    save(spark, tmp_path, "ops_income", [key | {"v_lob_code": "XXX", "n_annual_gross_income": Decimal(9), "d_financial_year": day}])
    save(spark, tmp_path, "lob_mapping", [])
    got = {r.stage: (r.n_rows, r.total) for r in month_end.month_end_staging(spark, str(tmp_path)).collect()}
    assert got == {"ledger": (1, 12), "positions": (1, 12), "heads": (2, 17), "income": (1, 9)}
