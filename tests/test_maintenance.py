"""Loads that stop or are repeated, and the quarter close, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlens.operators import tables as T
from ledgerlens.plans import capital_heads, lineage, month_end, trades
from ledgerlens.sources.warehouse import SCHEMAS
from tests.test_month_end import save


def _sources(spark, texts):
    return spark.createDataFrame([(path, path, text) for path, text in texts.items()], "file_path string, v_routine string, text string")


def test_lineage_refresh_survives_a_stop(spark, tmp_path, monkeypatch):
    store = str(tmp_path)
    before = {"a": "INSERT INTO T SELECT X FROM S;", "b": "DELETE FROM T;", "c": "DELETE FROM S;"}
    after = {"a": "INSERT INTO T SELECT X FROM R;\nDELETE FROM R;", "b": before["b"], "d": "UPDATE S SET X = 1;"}
    first = _sources(spark, before)
    lineage.seed_lineage_store(spark, first, lineage.current_fingerprints(first), store)
    write = T.write_version

    def stops_before_index(rows, path, version):
        if path.endswith("index"):
            raise RuntimeError("stopped")
        write(rows, path, version)

    monkeypatch.setattr(T, "write_version", stops_before_index)
    with pytest.raises(RuntimeError, match="stopped"):
        lineage.refresh_lineage(spark, _sources(spark, after), store)
    monkeypatch.undo()
    got = {r.file_path: (r.status, r.n_statements, r.n_writes, r.n_reads) for r in lineage.refresh_lineage(spark, _sources(spark, after), store).collect()}
    assert got == {"a": ("changed", 2, 2, 1), "b": ("unchanged", 1, 1, 0), "c": ("deleted", 0, 0, 0), "d": ("new", 1, 1, 0)}
    index, last = lineage._last_index(spark, os.path.join(store, "index"))
    stored = {(r.file_path, r.line_start, r.target) for r in lineage.stored_statements(spark, store, index).collect()}
    assert (last, stored) == (1, {("a", 1, "T"), ("a", 2, "R"), ("b", 1, "T"), ("d", 1, "S")})


def test_trade_loads_keep_rejects_and_the_last_row(spark, tmp_path):
    day = dt.date(2024, 1, 31)

    def feed(*rows):
        filled = [{"n_trade_skey": key, "fic_mis_date": day, "v_side": side, "n_notional": Decimal(n), "d_maturity_date": day} for key, side, n in rows]
        return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS["otc_trades"]) for r in filled], SCHEMAS["otc_trades"])

    trades.load_trades(spark, feed((1, " l", 10), (2, "S", 20), (3, "X", 30)), str(tmp_path), 0)
    for _ in range(2):
        trades.load_trades(spark, feed((2, "S", 25), (4, "Q", 1)), str(tmp_path), 1)
    assert {(r.n_trade_skey, r.v_side, r.n_notional) for r in trades.stored_trades(spark, str(tmp_path)).collect()} == {(1, "L", 10), (2, "S", 25)}
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert sorted((r.version, r.n_trade_skey, *r.reasons) for r in rejects) == [(0, 3, "bad_side"), (1, 4, "bad_side")]


def _close(spark, folder, ledger_amount):
    day, at = dt.date(2024, 12, 31), {"n_run_skey": 1, "n_mis_date_skey": 20241231, "n_entity_skey": 1, "n_gaap_skey": 1, "n_forecast_date_skey": 0}
    save(spark, folder, "acct_heads", [at | {"n_cap_comp_group_skey": 1, "v_std_acct_head_id": code, "n_std_acct_head_amt": Decimal(n)}
                                       for code, n in {"CAP030": 999, "CAP050": 1000, "CAP010": -500}.items()])
    save(spark, folder, "run_parameters", [])
    save(spark, folder, "capital_ranges", [
        {"v_cap_head_cd": "CAPH030", "v_lv_code": "LE01", "v_from_gl_code": "1", "v_to_gl_code": "2"}, {"v_cap_head_cd": "CAPH013", "v_lv_code": "LE01"}])
    save(spark, folder, "gl_data", [{"fic_mis_date": day, "v_gl_code": "15", "v_lv_code": "LE01", "n_amount_lcy": Decimal(ledger_amount)}])
    save(spark, folder, "product_positions", [{"fic_mis_date": day, "f_past_due_flag": "Y", "n_provision_shortfall": Decimal(20)}])
    [row] = capital_heads.capital_quarter_close(spark, str(folder)).collect()
    return row.cet1_ratio


def test_ledger_changes_reach_the_ratios(spark, tmp_path):
    # The ledger's amount less the provision shortfall, over risk-weighted assets of 1000.
    assert _close(spark, tmp_path / "a", 120) == pytest.approx(0.10)
    assert _close(spark, tmp_path / "b", 220) == pytest.approx(0.20)


def test_stakes_of_a_group(spark, tmp_path):
    day = dt.date(2024, 12, 31)
    save(spark, tmp_path, "entity_master", [
        {"n_entity_skey": 1, "v_consl_approach": "FLCS", "n_shareholding_percent": Decimal("0.3")},
        {"n_entity_skey": 2, "v_consl_approach": "PRCS", "n_shareholding_percent": Decimal("0.5")},
        {"n_entity_skey": 3, "v_consl_approach": "PRCS", "f_regulatory_entity_ind": "N", "n_shareholding_percent": Decimal("0.5")}])
    stakes = [("P", 1, "0.05"), ("P", 2, "0.1"), ("Q", 2, "0.1"), ("Q", 3, "0.04"), ("Q", 3, None)]
    save(spark, tmp_path, "party_holdings", [{"fic_mis_date": day, "v_party_code": p, "n_entity_skey": e, "n_shareholding_percent": s and Decimal(s)} for p, e, s in stakes])
    got = {r.party: (round(r.group_stake, 6), r.significant) for r in capital_heads.significant_holdings(spark, str(tmp_path)).collect()}
    assert got == {"P": (0.10, True), "Q": (0.09, False)}


def test_a_failed_reload_leaves_the_old_date(spark, tmp_path):
    day, other, table = dt.date(2024, 3, 31), dt.date(2024, 2, 29), str(tmp_path)
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "fic_mis_date date, n int")
    stored = lambda: {(r.fic_mis_date, r.n) for r in T.read_partitioned(spark, table, rows((day, 0)).schema).collect()}
    T.write_partitioned(rows((day, 1), (day, 2), (other, 3)), table, "fic_mis_date")
    broken = rows((day, 4)).selectExpr("fic_mis_date", "cast(assert_true(n < 4, 'stopped') is null as int) as n")
    with pytest.raises(Exception, match="stopped"):
        T.replace_snapshot(table, broken, day)
    assert stored() == {(day, 1), (day, 2), (other, 3)}
    T.replace_snapshot(table, rows((day, 5)), day)
    assert stored() == {(day, 5), (other, 3)}
    T.replace_snapshot(table, rows((day, 5)).limit(0), day)
    assert stored() == {(other, 3)}


def test_month_end_tables_last(spark, tmp_path):
    result = month_end.reconcile_books(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path))
    kept = T.read_versions(spark, f"{tmp_path}/reconciliation_breaks", result.schema)
    assert kept.count() == result.filter("status <> 'matched'").count() > 0
