"""Capital jobs on a small head table with hand-computed results.

The head amounts below are made up for the test; each expected value is
worked out in the comment next to it.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from ledgerlens.plans import capital_heads as C
from ledgerlens.sources.warehouse import SCHEMAS


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("heads"))
    rows = [
        # (date, group, head, amount); run 1, entity 1, GAAP 1, forecast 0
        (20240331, 1, "CAP060", 100), (20240331, 1, "CAP061", 6000), (20240331, 1, "CAP062", 4000),
        (20240331, 1, "CAP063", 10),
        (20240331, 1, "CAP070", 100), (20240331, 1, "CAP071", 120), (20240331, 1, "CAP072", 150),
        (20240331, 1, "CAP073", 1000), (20240331, 1, "CAP074", 20), (20240331, 1, "CAP075", 30),
        (20240331, 1, "CAP076", 45),
        (20240331, 1, "CAP010", 1000), (20240331, 1, "CAP080", 60), (20240331, 2, "CAP081", 40),
        (20240331, 1, "CAP082", 20), (20240331, 1, "CAP083", 150), (20240331, 2, "CAP084", 5),
        (20240331, 1, "CAP040", 90), (20240331, 1, "CAP041", 15), (20240331, 1, "CAP042", 20),
        (20240331, 1, "CAP050", 1000),
        (20230331, 1, "CAP090", 100), (20240630, 1, "CAP092", 50), (20221231, 1, "CAP091", 10),
        (20240630, 1, "CAP040", 50), (20240630, 1, "CAP050", 1000),
    ]
    full = [(i, h, 1, dt, 1, g, 1, 0, Decimal(a)) for i, (dt, g, h, a) in enumerate(rows)]
    spark.createDataFrame(full, SCHEMAS["acct_heads"]).write.parquet(os.path.join(d, "acct_heads.parquet"))
    return d


def test_eligible_provisions(spark, base):
    r = C.eligible_provisions(spark, base).collect()[0]
    # Split 100 by RWA 6000:4000 -> 60 / 40; SA capped at 1.25% x 6000 = 75 -> 60;
    # IRB excess over EL 40 - 10 = 30 capped at 0.6% x 4000 = 24.
    assert (r.provision_sa, r.provision_irb) == pytest.approx((60.0, 40.0))
    assert (r.eligible_sa, r.eligible_irb, r.eligible_total) == pytest.approx((60.0, 24.0, 84.0))


def test_minority_interest(spark, base):
    r = C.minority_interest(spark, base).collect()[0]
    # CET1 surplus 100 - 70 = 30, share 20/100 -> 6; tier 1: (120 - 85) x 30/120 = 8.75;
    # total: (150 - 105) x 45/150 = 13.5; AT1 = 8.75 - 6, T2 = 13.5 - 8.75.
    assert (r.deduction_cet1, r.deduction_at1, r.deduction_t2) == pytest.approx((6.0, 2.75, 4.75))


def test_investment_deductions(spark, base):
    got = {(r.n_cap_comp_group_skey, r.tier): r for r in C.investment_deductions(spark, base).collect()}
    # Insignificant 60 + 40 + 20 = 120 exceeds 10% of CET1 (100) by 20, spread 60:40:20.
    assert got[(1, "CET1")].insignificant == pytest.approx(10.0)
    assert got[(2, "AT1")].insignificant == pytest.approx(20 * 40 / 120)
    assert got[(1, "T2")].insignificant == pytest.approx(20 * 20 / 120)
    # Significant CET1 150 exceeds 100 by 50; significant AT1 5 is deducted in full.
    assert got[(1, "CET1")].significant == pytest.approx(50.0)
    assert got[(2, "AT1")].significant == pytest.approx(5.0)
    assert got[(1, "CET1")].deduction == pytest.approx(60.0)


def test_phase_in(spark, base):
    got = {r.head: r for r in C.phase_in(spark, base).collect()}
    # 2023 deducts 80%, 2022 60%, 2024 has no schedule row (100%).
    assert (got["CAP090"].deducted, got["CAP090"].remaining, got["CAP090"].rwa) == pytest.approx((80.0, 20.0, 0.0))
    assert (got["CAP091"].deducted, got["CAP091"].remaining, got["CAP091"].rwa) == pytest.approx((6.0, 4.0, 4.0))
    assert (got["CAP092"].phase_in_pct, got["CAP092"].deducted, got["CAP092"].remaining) == pytest.approx((1.0, 50.0, 0.0))


def test_capital_buffers(spark, base):
    got = {r.n_mis_date_skey: r for r in C.capital_buffers(spark, base).collect()}
    a = got[20240331]
    # Ratios 9%, 10.5%, 12.5%: 4.5 points above every minimum -> 45 available,
    # 2.5% x 1000 = 25 required, 20 excess; CET1 above the buffer range -> 0.
    assert (a.available_buffer, a.required_buffer, a.buffer_excess) == pytest.approx((45.0, 25.0, 20.0))
    assert a.conservation_ratio == 0.0
    b = got[20240630]
    # CET1 5% lies in the first quartile (4.5% to 5.125%): conserve everything.
    assert b.available_buffer == pytest.approx(0.0) and b.conservation_ratio == 1.0
