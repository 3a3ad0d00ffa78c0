"""Invariants: allocations add up, loads account for every row, results do
not depend on how the data is partitioned, and plans stay on the JVM side."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import capital_heads, lineage, positions, risk_series, trades
from tests.conftest import data_root


def _base(name="sf0.001"):
    return os.path.join(data_root(), name)


def test_pro_rata_allocation_adds_up_to_pool_totals(spark):
    base = _base()
    alloc = trades.pro_rata_allocation(spark, base)
    t = spark.read.parquet(os.path.join(base, "otc_trades.parquet"))
    per_pool = t.join(alloc, "n_trade_skey").groupBy("fic_mis_date", "v_netting_pool_id").agg(
        F.sum("alloc").alias("allocated"),
        F.coalesce(F.sum("n_hedge_notional"), F.lit(0)).cast("double").alias("total"),
        F.sum("n_notional").alias("w"),
    )
    for r in per_pool.collect():
        if r.w is not None and r.w > 0:
            assert r.allocated == pytest.approx(r.total, rel=1e-9, abs=1e-6)
        else:
            assert r.allocated == 0.0


def test_cva_allocation_adds_up_to_the_charge(spark):
    out = trades.cva_charge(spark, _base())
    per_date = out.groupBy("fic_mis_date").agg(F.sum("charge_alloc").alias("a"), F.max("charge").alias("c"))
    for r in per_date.collect():
        assert r.a == pytest.approx(r.c, rel=1e-9, abs=1e-6)


@pytest.mark.parametrize(
    "job",
    [positions.grouped_balance_totals, positions.cumulative_share, risk_series.forward_fill_risk,
     capital_heads.derive_heads, lineage.routine_dependency_levels, trades.allocation_rank],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, job):
    base = _base("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = job(spark, base)
        one_rows = sorted(map(str, one.collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many_rows = sorted(map(str, job(spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one_rows == many_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_is_pruned_and_filtered(spark):
    df = positions.snapshot_compare(spark, _base())
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(fic_mis_date" in text or "PushedFilters: [IsNotNull(fic_mis_date), In(fic_mis_date" in text
    scan = [ln for ln in text.splitlines() if "ReadSchema" in ln or "FileScan" in ln]
    assert scan and all("load_ts" not in ln and "v_gl_code" not in ln for ln in scan)
