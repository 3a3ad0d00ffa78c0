"""Capital and risk calculations, evaluated for all scopes in one job.

A scope is (run, reporting date, entity, GAAP, forecast date). Every formula
groups, joins and windows over the full scope so that runs never mix. Rates,
weights and limits are parameters. Head amounts are summed as decimals and
ratios are computed in double precision and rounded last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_true, year_fraction

# Products whose balance is floored at zero when it becomes an exposure.
FLOORED_PRODUCTS = ("CARD", "BILL", "LOAN")
# Loan seniorities exempt from the zero floor.
UNFLOORED_LOAN_SENIORITY = (1, 2)
EXPOSURE_PRODUCTS = ("LOAN", "CARD", "BILL", "LEASE")


def build_exposures(
    positions: DataFrame,
    rate: Column,
    products: Sequence[str] = EXPOSURE_PRODUCTS,
    prod_col: str = "v_prod_code",
    balance_col: str = "n_eop_bal",
    seniority_col: str = "n_seniority",
) -> DataFrame:
    """Product feeds as one exposure table: amount = rate x (floored) balance.

    Cards, bills and loans are floored at 0 except loans of seniority 1 or 2;
    other products (leases) are taken as they are.
    """
    prod = F.col(prod_col)
    bal = F.col(balance_col)
    exempt_loan = (prod == "LOAN") & is_true(F.col(seniority_col).isin(*UNFLOORED_LOAN_SENIORITY))
    floored = prod.isin(*FLOORED_PRODUCTS) & ~exempt_loan
    base = F.when(floored, F.greatest(bal, F.lit(0).cast(bal_type(positions, balance_col)))).otherwise(bal)
    amount = (base * rate).cast("decimal(22,3)")
    return positions.filter(prod.isin(*products)).withColumn("amount", amount)


def bal_type(df: DataFrame, name: str) -> str:
    return df.schema[name].dataType.simpleString()


# ---------------------------------------------------------------------------
# Maturity and netting pools
# ---------------------------------------------------------------------------


def residual_years(
    as_of: str = "fic_mis_date", maturity: str = "d_maturity_date", basis: str = "v_day_count"
) -> Column:
    """Residual maturity in years under the trade's day-count basis (NULL maturity: NULL)."""
    return F.when(F.col(maturity).isNotNull(), year_fraction(as_of, maturity, basis))


def last_reprice_date(
    issue: str = "d_issue_date", as_of: str = "fic_mis_date", freq: str = "n_coupon_freq_months"
) -> Column:
    """Issue date plus the largest whole number of coupon periods not after ``as_of``.

    Month-end issue dates stay at month end. NULL when the issue date is
    after ``as_of`` or the frequency is not positive.
    """
    i, d, f = F.col(issue), F.col(as_of), F.col(freq)
    months = (F.year(d) - F.year(i)) * 12 + (F.month(d) - F.month(i))
    k0 = F.floor(months / f).cast("int")

    def shifted(k: Column) -> Column:
        raw = F.add_months(i, k * f)
        return F.when(i == F.last_day(i), F.last_day(raw)).otherwise(raw)

    cand = shifted(k0)
    best = F.when(cand <= d, cand).otherwise(shifted(k0 - 1))
    return F.when((f > 0) & (i <= d), best)


def maturity_profile(trades: DataFrame) -> DataFrame:
    """Residual years by day count and the last repricing date of every trade."""
    return trades.withColumns(
        {"residual_years": residual_years(), "last_reprice": last_reprice_date()}
    )


def pool_maturity(trades: DataFrame, pool: str = "v_netting_pool_id") -> DataFrame:
    """Notional-weighted average residual maturity (actual/365) per date and pool.

    Trades with a NULL maturity or notional are skipped; 0 when the weights
    sum to 0. Trades outside a pool are excluded.
    """
    m = F.datediff("d_maturity_date", "fic_mis_date").cast("double") / F.lit(365.0)
    ok = F.col("d_maturity_date").isNotNull() & F.col("n_notional").isNotNull()
    num = F.sum(F.when(ok, F.col("n_notional").cast("double") * m))
    den = F.sum(F.when(ok, F.col("n_notional").cast("double")))
    return (
        trades.filter(F.col(pool).isNotNull())
        .groupBy("fic_mis_date", pool)
        .agg(F.when(is_true(den != 0), num / den).otherwise(F.lit(0.0)).alias("w_maturity"))
    )


def netting_pools(trades: DataFrame, pool: str = "v_netting_pool_id", rate: float = 0.05) -> DataFrame:
    """Per netting pool and date: notional, maturity M, exposure and maturity-adjusted exposure.

    ``ead`` = max(Σ mark-to-market, 0) (NULL when every value is NULL);
    ``adj_ead`` = M x ead x (1 - e^(-rate M)) / (rate M), the factor being 0
    when M <= 0. One aggregate per pool computes every term.
    """
    pooled = trades.filter(F.col(pool).isNotNull())
    m_days = F.datediff("d_maturity_date", "fic_mis_date").cast("double") / F.lit(365.0)
    ok = F.col("d_maturity_date").isNotNull() & F.col("n_notional").isNotNull()
    agg = pooled.groupBy("fic_mis_date", pool).agg(
        F.sum("n_notional").cast("decimal(38,3)").alias("notional"),
        F.sum(F.when(ok, F.col("n_notional").cast("double") * m_days)).alias("_num"),
        F.sum(F.when(ok, F.col("n_notional").cast("double"))).alias("_den"),
        F.sum(F.col("n_mtm").cast("double")).alias("_mtm"),
    )
    m = F.when(is_true(F.col("_den") != 0), F.col("_num") / F.col("_den")).otherwise(F.lit(0.0))
    out = agg.withColumn("m", m)
    ead = F.when(F.col("_mtm").isNotNull(), F.greatest(F.col("_mtm"), F.lit(0.0)))
    rm = F.lit(rate) * F.col("m")
    factor = F.when(F.col("m") > 0, (F.lit(1.0) - F.exp(-rm)) / rm).otherwise(F.lit(0.0))
    out = out.withColumn("ead", ead).withColumn("adj_ead", F.col("m") * F.col("ead") * factor)
    return out.drop("_num", "_den", "_mtm")


def cva_charge(
    trades: DataFrame,
    pools: DataFrame,
    pool: str = "v_netting_pool_id",
    cp: str = "v_counterparty_code",
    multiplier: float = 2.33,
    index_hedge: Column | None = None,
) -> DataFrame:
    """Standardised CVA charge and RWA per date, allocated to pooled trades pro rata.

    Per counterparty and date: E = Σ adjusted EAD of its pools (0 when it has
    none), H = Σ hedge notional of its trades, w = its largest CVA weight
    (counterparties without a weight are skipped) and x = w (E - H). Per
    date: charge = multiplier x sqrt((Σ 0.5 x - index hedge)² + Σ 0.75 x²),
    RWA = 12.5 x charge. Each pooled trade receives charge x notional / Σ
    notional of the date's pooled trades (0 when that sum is 0).
    """
    cp_pools = trades.filter(F.col(pool).isNotNull()).select("fic_mis_date", cp, pool).distinct()
    e = cp_pools.join(pools.select("fic_mis_date", pool, "adj_ead"), ["fic_mis_date", pool]).groupBy(
        "fic_mis_date", cp
    ).agg(F.sum("adj_ead").alias("_E"))
    hw = trades.groupBy("fic_mis_date", cp).agg(
        F.sum(F.coalesce(F.col("n_hedge_notional"), F.lit(0))).cast("double").alias("_H"),
        F.max("n_cva_weight").cast("double").alias("_w"),
    )
    x = (
        hw.filter(F.col("_w").isNotNull())
        .join(e, ["fic_mis_date", cp], "left")
        .withColumn("_x", F.col("_w") * (F.coalesce(F.col("_E"), F.lit(0.0)) - F.col("_H")))
    )
    hedge = index_hedge if index_hedge is not None else F.lit(0.0)
    per_date = x.groupBy("fic_mis_date").agg(
        F.sum(F.lit(0.5) * F.col("_x")).alias("_sys"),
        F.sum(F.lit(0.75) * F.col("_x") * F.col("_x")).alias("_idio"),
    ).withColumn(
        "charge",
        F.lit(multiplier) * F.sqrt(F.pow(F.col("_sys") - hedge, 2) + F.col("_idio")),
    ).withColumn("rwa", F.lit(12.5) * F.col("charge"))
    pooled = trades.filter(F.col(pool).isNotNull())
    totals = pooled.groupBy("fic_mis_date").agg(F.sum("n_notional").cast("double").alias("_W"))
    out = pooled.join(per_date.select("fic_mis_date", "charge", "rwa"), "fic_mis_date", "left").join(
        totals, "fic_mis_date", "left"
    )
    alloc = F.when(is_true(F.col("_W") != 0), F.col("charge") * F.col("n_notional").cast("double") / F.col("_W")).otherwise(
        F.lit(0.0)
    )
    return out.withColumn("charge_alloc", alloc).drop("_W")


def incurred_cva(
    trades: DataFrame,
    curve: DataFrame,
    add_on: Column,
) -> DataFrame:
    """Incurred CVA loss from projected and current expected exposure.

    ``curve`` gives per rating grade a ``discount`` rate, the current risk
    ``premium`` and the ``orig_premium`` at inception. Projected exposure
    E = (max(mark-to-market, 0) + notional x add-on) / (1 + discount); the
    original exposure E0 = notional x add-on / (1 + discount). Loss =
    max(E x premium - E0 x orig_premium, 0). Trades without a grade on the
    curve get NULL.
    """
    r = curve.select(
        F.col("v_rating_grade").alias("_grade"), "discount", "premium", "orig_premium"
    )
    j = trades.join(r, F.col("v_rating_grade") == F.col("_grade"), "left")
    notional = F.col("n_notional").cast("double")
    projected = F.greatest(F.col("n_mtm").cast("double"), F.lit(0.0))
    e_now = (projected + notional * add_on) / (F.lit(1.0) + F.col("discount"))
    e_orig = (notional * add_on) / (F.lit(1.0) + F.col("discount"))
    change = e_now * F.col("premium") - e_orig * F.col("orig_premium")
    loss = F.when(change.isNotNull(), F.greatest(change, F.lit(0.0)))
    return j.withColumns(
        {"expected_exposure": e_now, "original_exposure": e_orig, "incurred_cva_loss": loss}
    ).drop("_grade", "discount", "premium", "orig_premium")


# ---------------------------------------------------------------------------
# Market risk
# ---------------------------------------------------------------------------

# Standardised maturity method, coupon below 3%: upper edge of each of the 15
# time bands in years, its risk weight, and its zone.
MATURITY_BANDS = [
    (1 / 12, 0.0000, 1),
    (3 / 12, 0.0020, 1),
    (6 / 12, 0.0040, 1),
    (1.0, 0.0070, 1),
    (1.9, 0.0125, 2),
    (2.8, 0.0175, 2),
    (3.6, 0.0225, 2),
    (4.3, 0.0275, 3),
    (5.7, 0.0325, 3),
    (7.3, 0.0375, 3),
    (9.3, 0.0450, 3),
    (10.6, 0.0525, 3),
    (12.0, 0.0600, 3),
    (20.0, 0.0800, 3),
    (None, 0.1250, 3),
]
# Horizontal offset weights: within zones 1, 2, 3; between adjacent zones;
# between zones 1 and 3.
ZONE_WEIGHTS = {1: 0.40, 2: 0.30, 3: 0.30}
ADJACENT_WEIGHT = 0.40
FAR_WEIGHT = 1.00
# Vertical term: a share of the weighted long plus weighted short positions.
VERTICAL_WEIGHT = 0.05


def maturity_band(years: Column) -> tuple[Column, Column, Column]:
    """Band number (1-15), risk weight and zone of a residual maturity in years."""
    band = weight = zone = None
    for i, (edge, w, z) in enumerate(MATURITY_BANDS, start=1):
        cond = F.lit(True) if edge is None else years <= F.lit(edge)
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
        weight = F.when(cond, F.lit(w)) if weight is None else weight.when(cond, F.lit(w))
        zone = F.when(cond, F.lit(z)) if zone is None else zone.when(cond, F.lit(z))
    return band, weight, zone


def maturity_ladder(positions: DataFrame, signed: Column, years: Column) -> DataFrame:
    """Interest-rate general risk by the maturity method, per date and currency.

    Positions are slotted into 15 bands; the vertical term is 5% of the
    weighted long plus weighted short positions. Band net positions are
    offset per zone, then between adjacent zones and between zones 1 and 3
    (horizontal disallowances). The net open position is charged in full.
    """
    band, weight, zone = maturity_band(years)
    slotted = positions.filter(years.isNotNull() & signed.isNotNull()).withColumns(
        {"band": band, "_rw": weight, "zone": zone, "_s": signed.cast("double")}
    )
    per_band = slotted.groupBy("fic_mis_date", "v_ccy_code", "zone", "band").agg(
        F.sum(F.when(F.col("_s") > 0, F.col("_s") * F.col("_rw")).otherwise(0.0)).alias("w_long"),
        F.sum(F.when(F.col("_s") < 0, -F.col("_s") * F.col("_rw")).otherwise(0.0)).alias("w_short"),
    ).withColumns(
        {
            "band_matched": F.least("w_long", "w_short"),
            "band_net": F.col("w_long") - F.col("w_short"),
        }
    )
    per_zone = per_band.groupBy("fic_mis_date", "v_ccy_code", "zone").agg(
        F.sum(F.col("w_long") + F.col("w_short")).alias("_vm"),
        F.sum(F.when(F.col("band_net") > 0, F.col("band_net")).otherwise(0.0)).alias("_zl"),
        F.sum(F.when(F.col("band_net") < 0, -F.col("band_net")).otherwise(0.0)).alias("_zs"),
    )
    zw = F.when(F.col("zone") == 1, ZONE_WEIGHTS[1]).when(F.col("zone") == 2, ZONE_WEIGHTS[2]).otherwise(ZONE_WEIGHTS[3])
    per_zone = per_zone.withColumns(
        {
            "_zm": F.least("_zl", "_zs"),
            "_zn": F.col("_zl") - F.col("_zs"),
        }
    ).withColumn("_zcharge", zw * F.col("_zm"))
    wide = per_zone.groupBy("fic_mis_date", "v_ccy_code").agg(
        F.sum("_vm").alias("vertical_base"),
        F.sum("_zcharge").alias("zone_charge"),
        *[F.sum(F.when(F.col("zone") == z, F.col("_zn")).otherwise(0.0)).alias(f"_n{z}") for z in (1, 2, 3)],
    )

    def offset(a: Column, b: Column) -> Column:
        return F.when(a * b < 0, F.least(F.abs(a), F.abs(b))).otherwise(F.lit(0.0))

    def after(a: Column, b: Column) -> tuple[Column, Column]:
        m = offset(a, b)
        return a - F.signum(a) * m, b - F.signum(b) * m

    n1, n2, n3 = F.col("_n1"), F.col("_n2"), F.col("_n3")
    m12 = offset(n1, n2)
    n1b, n2b = after(n1, n2)
    m23 = offset(n2b, n3)
    n2c, n3b = after(n2b, n3)
    m13 = offset(n1b, n3b)
    out = wide.withColumns(
        {
            "vertical_charge": F.lit(VERTICAL_WEIGHT) * F.col("vertical_base"),
            "adjacent_charge": F.lit(ADJACENT_WEIGHT) * (m12 + m23),
            "far_charge": F.lit(FAR_WEIGHT) * m13,
            "net_open": F.abs(n1 + n2 + n3),
        }
    )
    out = out.withColumn(
        "charge",
        F.col("vertical_charge") + F.col("zone_charge") + F.col("adjacent_charge")
        + F.col("far_charge") + F.col("net_open"),
    )
    return out.drop("_n1", "_n2", "_n3")


def position_charges(
    positions: DataFrame,
    signed: Column,
    kinds: Mapping[str, Column],
    by: Sequence[str] = ("fic_mis_date", "v_ccy_code"),
    equity_rate: float = 0.08,
    commodity_rate: float = 0.15,
    commodity_gross_rate: float = 0.03,
) -> DataFrame:
    """Equity and commodity position charges per group and kind.

    ``kinds`` maps a kind name (``equity`` or ``commodity``) to a row
    condition. Equity: ``equity_rate`` x |net|. Commodity: ``commodity_rate``
    x |net| + ``commodity_gross_rate`` x gross.
    """
    kind = None
    for name, cond in kinds.items():
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
    rows = positions.withColumns({"kind": kind, "_amt": signed}).filter(
        F.col("kind").isNotNull() & F.col("_amt").isNotNull()
    )
    out = rows.groupBy(*by, "kind").agg(
        F.sum("_amt").cast("decimal(38,3)").alias("net"),
        F.sum(F.abs("_amt")).cast("decimal(38,3)").alias("gross"),
    )
    net, gross = F.col("net").cast("double"), F.col("gross").cast("double")
    charge = (
        F.when(F.col("kind") == "equity", F.lit(equity_rate) * F.abs(net))
        .when(
            F.col("kind") == "commodity",
            F.lit(commodity_rate) * F.abs(net) + F.lit(commodity_gross_rate) * gross,
        )
    )
    return out.withColumn("charge", charge)


def option_charges(
    options: DataFrame, by: Sequence[str] = ("fic_mis_date",), vega_rate: float = 0.0025,
    absolute_vega: bool = False,
) -> DataFrame:
    """Delta-plus option charge: Σ |negative gamma| + Σ rate x volatility x vega.

    The vega term is signed (equity) or absolute (``absolute_vega``, gold).
    Empty sums count 0.
    """
    vega = F.lit(vega_rate) * F.col("n_volatility") * F.col("n_vega")
    if absolute_vega:
        vega = F.abs(vega)
    out = options.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("n_gamma") < 0, F.abs("n_gamma"))), F.lit(0.0)).alias("gamma_part"),
        F.coalesce(F.sum(F.when(F.col("n_volatility").isNotNull(), vega)), F.lit(0.0)).alias("vega_part"),
    )
    return out.withColumn("charge", F.col("gamma_part") + F.col("vega_part"))


def net_collateral(
    collateral: DataFrame,
    haircuts: DataFrame,
    pool: str = "v_netting_pool_id",
) -> DataFrame:
    """Net independent collateral per pool and date after haircuts.

    ``collateral`` rows carry ``direction`` (``RECEIVED`` or ``PLACED``),
    ``segregated``, ``amount``, issuer type, grade and residual years.
    ``haircuts`` gives ``h`` per (issuer type, grade, maturity bucket) with
    buckets ``<=1``, ``<=5`` and ``>5`` years. Net = Σ received x (1 - h) -
    Σ unsegregated placed x (1 + h).
    """
    bucket = (
        F.when(F.col("residual_years") <= 1, F.lit("<=1"))
        .when(F.col("residual_years") <= 5, F.lit("<=5"))
        .otherwise(F.lit(">5"))
    )
    c = collateral.withColumn("_bucket", bucket)
    h = (
        haircuts.select(
            F.col("issuer_type").alias("_it"), F.col("grade").alias("_g"),
            F.col("bucket").alias("_b"), F.col("h").alias("_h"),
        )
    )
    j = c.join(
        h,
        (F.col("issuer_type") == F.col("_it")) & (F.col("grade") == F.col("_g")) & (F.col("_bucket") == F.col("_b")),
        "left",
    )
    hh = F.coalesce(F.col("_h"), F.lit(0.0))
    amt = F.col("amount").cast("double")
    signed = (
        F.when(F.col("direction") == "RECEIVED", amt * (F.lit(1.0) - hh))
        .when((F.col("direction") == "PLACED") & ~is_true(F.col("segregated")), -amt * (F.lit(1.0) + hh))
        .otherwise(F.lit(0.0))
    )
    return j.groupBy("fic_mis_date", pool).agg(
        F.sum(signed).alias("net_collateral"),
        F.sum(F.when(F.col("direction") == "RECEIVED", amt)).alias("received"),
        F.sum(F.when(F.col("direction") == "PLACED", amt)).alias("placed"),
    )


def default_fund_capital(
    contributions: DataFrame,
    risk_weight: float = 0.2,
    capital_ratio: float = 0.08,
    floor_rate: float = 0.0016,
) -> DataFrame:
    """Capital for default-fund contributions to clearing houses.

    Hypothetical capital K = member EAD x ``risk_weight`` x ``capital_ratio``.
    Qualifying house: capital = max(K x funded / total funded, ``floor_rate``
    x funded). Otherwise RWA = 12.5 x (funded + unfunded) and capital =
    RWA x ``capital_ratio``.
    """
    k = F.col("member_ead") * F.lit(risk_weight) * F.lit(capital_ratio)
    share = F.when(F.col("total_funded") > 0, F.col("funded") / F.col("total_funded")).otherwise(F.lit(0.0))
    q_cap = F.greatest(k * share, F.lit(floor_rate) * F.col("funded"))
    nq_rwa = F.lit(12.5) * (F.col("funded") + F.coalesce(F.col("unfunded"), F.lit(0.0)))
    qualifying = is_true(F.col("qualifying"))
    return contributions.withColumns(
        {
            "hypothetical_capital": k,
            "capital": F.when(qualifying, q_cap).otherwise(nq_rwa * F.lit(capital_ratio)),
            "rwa": F.when(qualifying, F.lit(12.5) * q_cap).otherwise(nq_rwa),
        }
    )
