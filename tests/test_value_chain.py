"""Per-account value chain on position rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from ledgerlens.plans import positions
from ledgerlens.sources.warehouse import SCHEMAS


def test_restated_and_overridden_accounts(spark, tmp_path):
    d = dt.date(2024, 3, 31)
    t1, t2 = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 9)

    def row(acct, code, branch, bal, ts):
        return (d, acct, "LE01", code, None, branch, None, None, None, None, None, None,
                Decimal(bal), None, None, None, ts)

    rows = [
        row("A1", "110000001", "BR1", 100, t1), row("A1", "110000001", "BR1", 120, t2),  # restated
        row("A2", "190000001", "BR00000", 50, t1), row("A2", "190000001", "BR00000", 50, t1),  # suspense, repeated
    ]
    base = str(tmp_path)
    spark.createDataFrame(rows, SCHEMAS["product_positions"]).write.parquet(
        os.path.join(base, "product_positions.parquet")
    )
    got = {(r.v_account_number, r.stage): (float(r.value), r.n_rows)
           for r in positions.position_value_chain(spark, base).collect()}
    # A1: raw rows add up to 220; the later version (120) is kept; no override.
    assert got[("A1", 1)] == (220.0, 2) and got[("A1", 2)] == (120.0, 1) and got[("A1", 3)] == (120.0, 1)
    # A2: two copies add to 100 raw; one version of 50; forced to 0 on the suspense branch.
    assert got[("A2", 1)] == (100.0, 2) and got[("A2", 2)] == (50.0, 1) and got[("A2", 3)] == (0.0, 1)
