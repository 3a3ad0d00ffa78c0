"""Jobs over derivative trades in netting pools (``otc_trades``).

Netting pools are aggregated once per (date, pool); counterparty and date
totals are built from those aggregates, and allocations back to trades join
the small per-pool or per-date totals instead of windowing over hot
counterparties.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_true, money
from ledgerlens.operators import capital as C
from ledgerlens.operators import relational as R
from ledgerlens.operators import tables as T
from ledgerlens.operators.ratings import agency_weights
from ledgerlens.session import new_work_dir, written
from ledgerlens.sources.warehouse import SCHEMAS, read_table

POOL = "v_netting_pool_id"

# Residual-maturity bands of the currency ladder: upper edge in days.
LADDER_BANDS = [("B1", 365), ("B2", 1825), ("B3", None)]

# Credit quality step of each rating grade.
GRADE_STEP = {"AAA": 1, "AA": 1, "A": 2, "BBB": 3, "BB": 4, "B": 5, "CCC": 6}

# Standardised risk weight by party type and credit quality step (1-6).
RISK_WEIGHTS = {
    "SOVEREIGN": [0.0, 0.2, 0.5, 1.0, 1.0, 1.5],
    "BANK": [0.2, 0.5, 0.5, 1.0, 1.0, 1.5],
    "CORPORATE": [0.2, 0.5, 1.0, 1.0, 1.5, 1.5],
}
UNRATED_WEIGHT = 1.0

# Party type assumed for each product's counterparty.
PRODUCT_PARTY = {
    "IRS": "BANK", "FXF": "BANK", "XCS": "BANK", "CDS": "BANK",
    "EQO": "CORPORATE", "COM": "CORPORATE",
}

# Supervisory collateral haircuts by issuer type, grade group and residual
# maturity bucket (<=1, <=5, >5 years).
HAIRCUTS = [
    ("SOVEREIGN", "HIGH", [0.005, 0.02, 0.04]),
    ("SOVEREIGN", "MID", [0.01, 0.03, 0.06]),
    ("SOVEREIGN", "LOW", [0.15, 0.15, 0.15]),
    ("CORPORATE", "HIGH", [0.01, 0.04, 0.08]),
    ("CORPORATE", "MID", [0.02, 0.06, 0.12]),
    ("CORPORATE", "LOW", [0.25, 0.25, 0.25]),
]
SOVEREIGN_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "CHF"]

# Credit curve per rating grade for incurred CVA: discount rate, current risk
# premium and the premium at inception.
CVA_CURVE = [
    ("AAA", 0.030, 0.0010, 0.0008),
    ("AA", 0.031, 0.0020, 0.0015),
    ("A", 0.032, 0.0040, 0.0030),
    ("BBB", 0.034, 0.0090, 0.0070),
    ("BB", 0.038, 0.0200, 0.0150),
    ("B", 0.043, 0.0400, 0.0300),
    ("CCC", 0.050, 0.1000, 0.0700),
]
CVA_ADD_ON = 0.05

# Default-fund parameters: contribution as a share of cleared notional, and
# the best grades whose clearing houses count as qualifying.
DEFAULT_FUND_SHARE = 0.01
QUALIFYING_GRADES = ["AAA", "AA", "A"]

# Look-through legs per product: two-currency products split into a received
# and a paid leg.
PRODUCT_LEGS = {"XCS": [(1, 1.0), (2, -1.0)], "FXF": [(1, 1.0), (2, -1.0)]}


def _trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "otc_trades")


def _signed_notional() -> F.Column:
    side = F.col("v_side")
    return (
        F.when(side == "L", F.col("n_notional"))
        .when(side == "S", -F.col("n_notional"))
    )


# ---------------------------------------------------------------------------
# Pools and CVA
# ---------------------------------------------------------------------------


def weighted_maturity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notional-weighted residual maturity per netting pool and date."""
    return C.pool_maturity(_trades(spark, base_dir))


WEIGHTED_MATURITY_SQL = """
SELECT fic_mis_date, v_netting_pool_id,
       CASE WHEN coalesce(sum(CAST(n_notional AS DOUBLE)) FILTER (WHERE d_maturity_date IS NOT NULL
                     AND n_notional IS NOT NULL), 0) = 0 THEN 0.0
            ELSE sum(CAST(n_notional AS DOUBLE) * (d_maturity_date - fic_mis_date) / 365.0)
                   FILTER (WHERE d_maturity_date IS NOT NULL AND n_notional IS NOT NULL)
               / sum(CAST(n_notional AS DOUBLE)) FILTER (WHERE d_maturity_date IS NOT NULL
                     AND n_notional IS NOT NULL) END AS w_maturity
FROM otc_trades WHERE v_netting_pool_id IS NOT NULL GROUP BY 1, 2
"""


def netting_pool_ead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pool and date: notional, maturity, floored exposure and maturity-adjusted exposure."""
    out = C.netting_pools(_trades(spark, base_dir))
    return out.select("fic_mis_date", POOL, "notional", "m", "ead", "adj_ead")


NETTING_POOL_EAD_SQL = """
WITH w AS (""" + WEIGHTED_MATURITY_SQL + """),
a AS (
  SELECT fic_mis_date, v_netting_pool_id, CAST(sum(n_notional) AS DECIMAL(38,3)) AS notional,
         CASE WHEN sum(CAST(n_mtm AS DOUBLE)) IS NULL THEN NULL
              ELSE greatest(sum(CAST(n_mtm AS DOUBLE)), 0.0) END AS ead
  FROM otc_trades WHERE v_netting_pool_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.fic_mis_date, a.v_netting_pool_id, a.notional, w.w_maturity AS m, a.ead,
       w.w_maturity * a.ead * CASE WHEN w.w_maturity > 0
            THEN (1 - exp(-0.05 * w.w_maturity)) / (0.05 * w.w_maturity) ELSE 0.0 END AS adj_ead
FROM a JOIN w USING (fic_mis_date, v_netting_pool_id)
"""


def cva_charge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardised CVA charge and RWA per date, allocated to pooled trades pro rata."""
    trades = _trades(spark, base_dir)
    out = C.cva_charge(trades, C.netting_pools(trades))
    return out.select("fic_mis_date", "n_trade_skey", "charge", "rwa", "charge_alloc")


CVA_CHARGE_SQL = """
WITH pe AS (""" + NETTING_POOL_EAD_SQL + """),
cpp AS (SELECT DISTINCT fic_mis_date, v_counterparty_code, v_netting_pool_id FROM otc_trades
        WHERE v_netting_pool_id IS NOT NULL),
e AS (SELECT fic_mis_date, v_counterparty_code, sum(adj_ead) AS e FROM cpp JOIN pe USING (fic_mis_date, v_netting_pool_id)
      GROUP BY 1, 2),
hw AS (SELECT fic_mis_date, v_counterparty_code, CAST(sum(coalesce(n_hedge_notional, 0)) AS DOUBLE) AS h,
              CAST(max(n_cva_weight) AS DOUBLE) AS w FROM otc_trades GROUP BY 1, 2),
x AS (SELECT hw.fic_mis_date, hw.w * (coalesce(e.e, 0) - hw.h) AS x FROM hw
      LEFT JOIN e USING (fic_mis_date, v_counterparty_code) WHERE hw.w IS NOT NULL),
c AS (SELECT fic_mis_date, 2.33 * sqrt(pow(sum(0.5 * x), 2) + sum(0.75 * x * x)) AS charge FROM x GROUP BY 1),
t AS (SELECT fic_mis_date, CAST(sum(n_notional) AS DOUBLE) AS wsum FROM otc_trades
      WHERE v_netting_pool_id IS NOT NULL GROUP BY 1)
SELECT p.fic_mis_date, p.n_trade_skey, c.charge, 12.5 * c.charge AS rwa,
       CASE WHEN coalesce(t.wsum, 0) <> 0 THEN c.charge * CAST(p.n_notional AS DOUBLE) / t.wsum ELSE 0.0 END
         AS charge_alloc
FROM otc_trades p LEFT JOIN c USING (fic_mis_date) LEFT JOIN t USING (fic_mis_date)
WHERE p.v_netting_pool_id IS NOT NULL
"""


def pro_rata_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pool hedge total allocated to pooled trades in proportion to notional."""
    pooled = _trades(spark, base_dir).filter(F.col(POOL).isNotNull())
    total = F.coalesce(F.sum("n_hedge_notional"), F.lit(0))
    out = R.pro_rata(pooled, ["fic_mis_date", POOL], total, "n_notional", "alloc")
    return out.select("n_trade_skey", "alloc")


PRO_RATA_ALLOCATION_SQL = """
WITH s AS (SELECT fic_mis_date, v_netting_pool_id, coalesce(sum(n_hedge_notional), 0) AS total,
                  sum(n_notional) AS w
           FROM otc_trades WHERE v_netting_pool_id IS NOT NULL GROUP BY 1, 2)
SELECT t.n_trade_skey,
       CASE WHEN s.w > 0 AND t.n_notional IS NOT NULL
            THEN CAST(s.total AS DOUBLE) * CAST(t.n_notional AS DOUBLE) / CAST(s.w AS DOUBLE) ELSE 0.0 END AS alloc
FROM otc_trades t JOIN s USING (fic_mis_date, v_netting_pool_id)
"""


def incurred_cva(spark: SparkSession, base_dir: str) -> DataFrame:
    """Projected and original expected exposure and incurred CVA loss per trade."""
    curve = spark.createDataFrame(
        CVA_CURVE, "v_rating_grade string, discount double, premium double, orig_premium double"
    )
    out = C.incurred_cva(_trades(spark, base_dir), curve, F.lit(CVA_ADD_ON))
    return out.select(
        "fic_mis_date", "n_trade_skey", "v_counterparty_code", "v_rating_grade",
        "expected_exposure", "original_exposure", "incurred_cva_loss",
    )


def default_fund_capital(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capital for default-fund contributions, treating each counterparty as a clearing member.

    Member exposure is the counterparty's maturity-adjusted pool exposure;
    its funded contribution is a share of its cleared notional; its house
    qualifies when its best grade is investment grade A or better.
    """
    trades = _trades(spark, base_dir)
    pools = C.netting_pools(trades)
    cp_pools = trades.filter(F.col(POOL).isNotNull()).select("fic_mis_date", "v_counterparty_code", POOL).distinct()
    ead = cp_pools.join(pools, ["fic_mis_date", POOL]).groupBy("fic_mis_date", "v_counterparty_code").agg(
        F.coalesce(F.sum("adj_ead"), F.lit(0.0)).alias("member_ead")
    )
    contrib = trades.groupBy("fic_mis_date", "v_counterparty_code").agg(
        (F.lit(DEFAULT_FUND_SHARE) * F.coalesce(F.sum(F.abs("n_notional")), F.lit(0)).cast("double")).alias("funded"),
        F.max(F.col("v_rating_grade").isin(QUALIFYING_GRADES)).alias("qualifying"),
    )
    rows = contrib.join(ead, ["fic_mis_date", "v_counterparty_code"], "left").withColumns(
        {"member_ead": F.coalesce("member_ead", F.lit(0.0)), "unfunded": F.lit(0.0)}
    )
    totals = rows.groupBy("fic_mis_date").agg(F.sum("funded").alias("total_funded"))
    out = C.default_fund_capital(rows.join(totals, "fic_mis_date"))
    return out.select(
        "fic_mis_date", "v_counterparty_code", "qualifying", "member_ead", "funded",
        "hypothetical_capital", "capital", "rwa",
    )


def net_collateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net independent collateral per pool after supervisory haircuts.

    Each pooled trade's variation margin is the collateral: a positive
    mark-to-market is collateral received, a negative one collateral placed
    (segregated for credit default swaps). Issuers in reserve currencies
    count as sovereign, others as corporate; the trade grade gives the
    haircut grade group.
    """
    trades = _trades(spark, base_dir).filter(F.col(POOL).isNotNull() & F.col("n_mtm").isNotNull())
    grade = F.col("v_rating_grade")
    coll = trades.select(
        "fic_mis_date", POOL,
        F.when(F.col("n_mtm") >= 0, F.lit("RECEIVED")).otherwise(F.lit("PLACED")).alias("direction"),
        (F.col("v_product_type") == "CDS").alias("segregated"),
        F.abs("n_mtm").alias("amount"),
        F.when(F.col("v_ccy_code").isin(SOVEREIGN_CURRENCIES), F.lit("SOVEREIGN")).otherwise(F.lit("CORPORATE")).alias("issuer_type"),
        F.when(grade.isin("AAA", "AA"), F.lit("HIGH")).when(grade.isin("A", "BBB"), F.lit("MID")).otherwise(F.lit("LOW")).alias("grade"),
        (F.datediff("d_maturity_date", "fic_mis_date") / F.lit(365.0)).alias("residual_years"),
    )
    rows = [
        (it, g, b, h)
        for it, g, hs in HAIRCUTS
        for b, h in zip(["<=1", "<=5", ">5"], hs)
    ]
    haircuts = spark.createDataFrame(rows, "issuer_type string, grade string, bucket string, h double")
    return C.net_collateral(coll, haircuts)


# ---------------------------------------------------------------------------
# Maturity, ladders and market risk
# ---------------------------------------------------------------------------


def maturity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residual years by day count and last repricing date of every trade."""
    out = C.maturity_profile(_trades(spark, base_dir))
    return out.select("n_trade_skey", "residual_years", "last_reprice")


MATURITY_PROFILE_SQL = """
WITH b AS (
  SELECT n_trade_skey, fic_mis_date, d_maturity_date, v_day_count, d_issue_date, n_coupon_freq_months,
         CAST(floor(((year(fic_mis_date) - year(d_issue_date)) * 12 + month(fic_mis_date) - month(d_issue_date))
                    / n_coupon_freq_months) AS INTEGER) AS k0,
         d_issue_date = last_day(d_issue_date) AS eom
  FROM otc_trades
), c AS (
  SELECT *,
    CASE WHEN eom THEN last_day(d_issue_date + to_months(k0 * n_coupon_freq_months))
         ELSE CAST(d_issue_date + to_months(k0 * n_coupon_freq_months) AS DATE) END AS c0,
    CASE WHEN eom THEN last_day(d_issue_date + to_months((k0 - 1) * n_coupon_freq_months))
         ELSE CAST(d_issue_date + to_months((k0 - 1) * n_coupon_freq_months) AS DATE) END AS c1
  FROM b
)
SELECT n_trade_skey,
  CASE WHEN d_maturity_date IS NULL THEN NULL
       WHEN v_day_count = 'ACT/360' THEN (d_maturity_date - fic_mis_date) / 360.0
       WHEN v_day_count = '30/360' THEN (360 * (year(d_maturity_date) - year(fic_mis_date))
            + 30 * (month(d_maturity_date) - month(fic_mis_date))
            + (least(day(d_maturity_date), 30) - least(day(fic_mis_date), 30))) / 360.0
       ELSE (d_maturity_date - fic_mis_date) / 365.0 END AS residual_years,
  CASE WHEN n_coupon_freq_months > 0 AND d_issue_date <= fic_mis_date
       THEN CASE WHEN c0 <= fic_mis_date THEN c0 ELSE c1 END END AS last_reprice
FROM c
"""


def densify_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade notional per date, currency and maturity band, with zero rows for empty cells."""
    trades = _trades(spark, base_dir)
    days = F.datediff("d_maturity_date", "fic_mis_date")
    band = None
    for name, edge in LADDER_BANDS:
        cond = F.lit(True) if edge is None else days <= edge
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    sums = (
        trades.filter(F.col("d_maturity_date").isNotNull())
        .withColumn("band", band)
        .groupBy("fic_mis_date", "v_ccy_code", "band")
        .agg(money(F.coalesce(F.sum("n_notional"), F.lit(0))).alias("amount"))
    )
    grid = R.mapping_grid(trades.select("fic_mis_date"), trades.select("v_ccy_code")).withColumn(
        "band", F.explode(F.array(*[F.lit(n) for n, _ in LADDER_BANDS]))
    )
    out = R.densify(sums, grid, ["fic_mis_date", "v_ccy_code", "band"], {"amount": money(F.lit(0))})
    return out.select("fic_mis_date", "v_ccy_code", "band", "amount")


DENSIFY_LADDER_SQL = """
WITH g AS (
  SELECT d.fic_mis_date, c.v_ccy_code, b.band
  FROM (SELECT DISTINCT fic_mis_date FROM otc_trades) d
  CROSS JOIN (SELECT DISTINCT v_ccy_code FROM otc_trades) c
  CROSS JOIN (SELECT unnest(['B1','B2','B3']) AS band) b
), s AS (
  SELECT fic_mis_date, v_ccy_code,
         CASE WHEN d_maturity_date - fic_mis_date <= 365 THEN 'B1'
              WHEN d_maturity_date - fic_mis_date <= 1825 THEN 'B2' ELSE 'B3' END AS band,
         sum(n_notional) AS amount
  FROM otc_trades WHERE d_maturity_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT g.fic_mis_date, g.v_ccy_code, g.band, CAST(coalesce(s.amount, 0) AS DECIMAL(38,3)) AS amount
FROM g LEFT JOIN s USING (fic_mis_date, v_ccy_code, band)
"""


def maturity_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interest-rate general risk per date and currency by the 15-band maturity method."""
    trades = _trades(spark, base_dir)
    years = F.datediff("d_maturity_date", "fic_mis_date").cast("double") / F.lit(365.0)
    out = C.maturity_ladder(trades, _signed_notional(), years)
    return out.select(
        "fic_mis_date", "v_ccy_code", "vertical_charge", "zone_charge", "adjacent_charge",
        "far_charge", "net_open", "charge",
    )


def position_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equity and commodity position charges per date and currency."""
    out = C.position_charges(
        _trades(spark, base_dir),
        _signed_notional(),
        {
            "equity": F.col("v_product_type") == "EQO",
            "commodity": F.col("v_product_type") == "COM",
        },
    )
    return out.select("fic_mis_date", "v_ccy_code", "kind", "net", "gross", "charge")


POSITION_CHARGES_SQL = """
WITH r AS (
  SELECT fic_mis_date, v_ccy_code,
         CASE v_product_type WHEN 'EQO' THEN 'equity' WHEN 'COM' THEN 'commodity' END AS kind,
         CASE v_side WHEN 'L' THEN n_notional WHEN 'S' THEN -n_notional END AS amt
  FROM otc_trades
)
SELECT fic_mis_date, v_ccy_code, kind, CAST(sum(amt) AS DECIMAL(38,3)) AS net,
       CAST(sum(abs(amt)) AS DECIMAL(38,3)) AS gross,
       CASE WHEN kind = 'equity' THEN 0.08 * abs(CAST(sum(amt) AS DOUBLE))
            ELSE 0.15 * abs(CAST(sum(amt) AS DOUBLE)) + 0.03 * CAST(sum(abs(amt)) AS DOUBLE) END AS charge
FROM r WHERE kind IS NOT NULL AND amt IS NOT NULL GROUP BY 1, 2, 3
"""


def option_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delta-plus equity option charge per date: negative gamma plus volatility-weighted vega."""
    opts = _trades(spark, base_dir).filter(F.col("v_product_type") == "EQO")
    return C.option_charges(opts).select("fic_mis_date", "gamma_part", "vega_part", "charge")


OPTION_CHARGES_SQL = """
SELECT fic_mis_date,
       coalesce(sum(abs(n_gamma)) FILTER (WHERE n_gamma < 0), 0.0) AS gamma_part,
       coalesce(sum(0.0025 * n_volatility * n_vega) FILTER (WHERE n_volatility IS NOT NULL), 0.0) AS vega_part,
       coalesce(sum(abs(n_gamma)) FILTER (WHERE n_gamma < 0), 0.0)
       + coalesce(sum(0.0025 * n_volatility * n_vega) FILTER (WHERE n_volatility IS NOT NULL), 0.0) AS charge
FROM otc_trades WHERE v_product_type = 'EQO' GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Grids, sets, ratings and ranks
# ---------------------------------------------------------------------------


def mapping_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product type x rating grade x reporting date scaffold for weight rules to fill."""
    t = _trades(spark, base_dir)
    grid = R.mapping_grid(
        t.select("v_product_type").filter(F.col("v_product_type").isNotNull()),
        t.select("v_rating_grade").filter(F.col("v_rating_grade").isNotNull()),
        t.select("fic_mis_date"),
    )
    return grid.withColumn("weight", F.lit(None).cast("double"))


MAPPING_GRID_SQL = """
SELECT p.v_product_type, g.v_rating_grade, d.fic_mis_date, CAST(NULL AS DOUBLE) AS weight
FROM (SELECT DISTINCT v_product_type FROM otc_trades WHERE v_product_type IS NOT NULL) p
CROSS JOIN (SELECT DISTINCT v_rating_grade FROM otc_trades WHERE v_rating_grade IS NOT NULL) g
CROSS JOIN (SELECT DISTINCT fic_mis_date FROM otc_trades) d
"""


def missing_entity_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counterparties lacking a reporting-entity row, added with a zero share."""
    t = _trades(spark, base_dir)
    required = t.select("v_counterparty_code", F.lit("LE01").alias("entity")).distinct()
    present = t.filter(F.col(POOL).isNotNull()).select("v_counterparty_code", F.lit("LE01").alias("entity"))
    return R.missing_rows(required, present).withColumn("share", F.lit(0.0))


MISSING_ENTITY_ROWS_SQL = """
SELECT v_counterparty_code, 'LE01' AS entity, 0.0 AS share FROM (
  SELECT DISTINCT v_counterparty_code FROM otc_trades
  EXCEPT
  SELECT v_counterparty_code FROM otc_trades WHERE v_netting_pool_id IS NOT NULL)
"""


def _grade_weights(spark: SparkSession) -> DataFrame:
    rows = [
        (party, grade, float(weights[step - 1]))
        for party, weights in RISK_WEIGHTS.items()
        for grade, step in GRADE_STEP.items()
    ]
    return spark.createDataFrame(rows, "party_type string, v_rating_grade string, risk_weight double")


def _party_type() -> Column:
    """Party type assumed from a trade's product; corporate where the product is not listed."""
    party = F.create_map(*[F.lit(x) for pair in PRODUCT_PARTY.items() for x in pair])
    return F.coalesce(party[F.col("v_product_type")], F.lit("CORPORATE"))


def agency_risk_weights(trades: DataFrame, ratings: DataFrame, agencies: DataFrame, scales: DataFrame) -> DataFrame:
    """Risk weight of each trade from its counterparty's ratings by allowed agencies on the trade's date.

    ``ratings``, ``agencies`` and ``scales`` are as ``agency_weights`` takes them.
    """
    exposures = trades.select(
        "n_trade_skey", F.col("v_counterparty_code").alias("party"), _party_type().alias("party_type"), F.col("fic_mis_date").alias("day"))
    steps = [(party, step, weight) for party, row in RISK_WEIGHTS.items() for step, weight in enumerate(row, 1)]
    weights = trades.sparkSession.createDataFrame(steps, "party_type string, step int, risk_weight double")
    found = agency_weights(exposures, ratings, agencies, scales, weights, UNRATED_WEIGHT)
    return found.select(F.col("day").alias("fic_mis_date"), "n_trade_skey", F.col("party").alias("v_counterparty_code"), "party_type", "n_ratings", "risk_weight")


# Chart-of-accounts party-type code of each weight-table party type.
CHART_PARTY_CODE = {"SOVEREIGN": "SOV", "BANK": "BANK", "CORPORATE": "CORP"}


def assign_risk_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk weight of each trade's counterparty by party type and rating grade.

    Only recognised grades count as ratings; the party type comes from the
    product. The chart of accounts is the party-type dimension: a party type
    whose code the chart does not carry gets the unrated weight, as do
    unrated exposures.
    """
    t = _trades(spark, base_dir)
    chart_code = F.create_map(*[x for k, v in CHART_PARTY_CODE.items() for x in (F.lit(k), F.lit(v))])
    rated = t.withColumn("party_type", _party_type()).withColumns(
        {
            "credit_quality_step": F.create_map(
                *[x for g, st in GRADE_STEP.items() for x in (F.lit(g), F.lit(st))]
            )[F.col("v_rating_grade")],
            "_party_code": chart_code[F.col("party_type")],
        }
    )
    known = (
        read_table(spark, base_dir, "coa_details")
        .select(F.col("v_party_type_code").alias("_party_code"))
        .filter(F.col("_party_code").isNotNull())
        .distinct()
        .withColumn("party_type_known", F.lit(True))
    )
    out = rated.join(known, "_party_code", "left").join(
        F.broadcast(_grade_weights(spark)), ["party_type", "v_rating_grade"], "left"
    )
    weight = F.when(F.col("party_type_known").isNotNull(), F.col("risk_weight"))
    return out.select(
        "fic_mis_date", "n_trade_skey", "v_counterparty_code", "party_type", "v_rating_grade",
        "credit_quality_step",
        F.coalesce(weight, F.lit(UNRATED_WEIGHT)).alias("risk_weight"),
    )


def rank_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of a counterparty's distinct rating assessments on a date by risk weight.

    Each distinct grade a counterparty carries on a date is one assessment. Only
    where all of them have one weight is a rating eligible: the lowest grade key.
    """
    weights = assign_risk_weights(spark, base_dir).filter(F.col("v_rating_grade").isNotNull())
    ratings = weights.select(
        "fic_mis_date", "v_counterparty_code", "v_rating_grade", "risk_weight"
    ).distinct()
    out = R.rank_ratings(ratings, ["fic_mis_date", "v_counterparty_code"], "risk_weight", "v_rating_grade")
    return out.select(
        "fic_mis_date", "v_counterparty_code", "v_rating_grade", "risk_weight", "weight_rank",
        "n_distinct_weights", "eligible",
    )


def allocation_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order in which pooled trades absorb collateral within each netting pool.

    Single-trade pools rank by product type, uncovered (no mark-to-market)
    last, then side. Multi-trade pools rank by side, weight descending,
    currency as funding class, value descending and trade key.
    """
    t = _trades(spark, base_dir).filter(F.col(POOL).isNotNull())
    sizes = t.groupBy("fic_mis_date", POOL).agg(F.count(F.lit(1)).alias("_n"))
    links = t.join(sizes, ["fic_mis_date", POOL]).withColumn(
        "pool_kind", F.when(F.col("_n") == 1, F.lit("ONE_TO_ONE")).otherwise(F.lit("ONE_TO_MANY"))
    ).withColumn("_pool", F.concat_ws("|", F.col("fic_mis_date").cast("string"), F.col(POOL)))
    out = R.allocation_rank(
        links,
        "_pool",
        "pool_kind",
        [F.col("v_product_type"), F.col("n_mtm").isNull(), F.col("v_side"), F.col("n_trade_skey")],
        [
            F.col("v_side"),
            F.col("n_cva_weight").desc_nulls_last(),
            F.col("v_ccy_code"),
            F.col("n_notional").desc_nulls_last(),
            F.col("n_trade_skey"),
        ],
    )
    return out.select("fic_mis_date", POOL, "n_trade_skey", "pool_kind", "allocation_rank")


def expand_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look through two-currency trades into numbered legs scaled by leg weight."""
    legs = spark.createDataFrame(
        [(p, n, float(w)) for p, ls in PRODUCT_LEGS.items() for n, w in ls],
        "v_product_type string, leg_id int, weight double",
    )
    t = _trades(spark, base_dir).select(
        "fic_mis_date", "n_trade_skey", "v_product_type", "v_ccy_code", "n_notional", "n_mtm"
    )
    out = R.expand_legs(
        t, legs, "v_product_type", "v_product_type", ["n_notional", "n_mtm"], "weight",
    )
    return out.select(
        "fic_mis_date", "n_trade_skey", "v_product_type", "leg_no",
        F.coalesce(F.col("weight"), F.lit(1.0)).alias("weight"), "n_notional", "n_mtm",
    )


def publish_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades and positions mapped onto one exposure schema, stamped with run key 1."""
    t = _trades(spark, base_dir)
    p = read_table(spark, base_dir, "product_positions")
    return T.publish_run(
        [
            (t, {
                "source": F.lit("TRADE"),
                "exposure_id": F.col("n_trade_skey").cast("string"),
                "as_of": F.col("fic_mis_date"),
                "entity": F.lit(None).cast("string"),
                "amount": F.col("n_notional"),
            }),
            (p, {
                "source": F.lit("POSITION"),
                "exposure_id": F.col("v_account_number"),
                "as_of": F.col("fic_mis_date"),
                "entity": F.col("v_lv_code"),
                "amount": F.col("n_eop_bal"),
            }),
        ],
        run_key=1,
    )


PUBLISH_RUN_SQL = """
SELECT CAST(1 AS BIGINT) AS n_run_skey, 'TRADE' AS source, CAST(n_trade_skey AS VARCHAR) AS exposure_id,
       fic_mis_date AS as_of, CAST(NULL AS VARCHAR) AS entity, n_notional AS amount FROM otc_trades
UNION ALL
SELECT 1, 'POSITION', v_account_number, fic_mis_date, v_lv_code, n_eop_bal FROM product_positions
"""


# ---------------------------------------------------------------------------
# Validated trade load
# ---------------------------------------------------------------------------


def load_trades(spark: SparkSession, feed: DataFrame, table_path: str, load: int = 0) -> DataFrame:
    """Normalise sides, quarantine invalid trades and upsert valid ones by trade key.

    Load number ``load`` writes its valid trades to ``table_path/trades`` and the others, with
    reasons, to ``table_path/rejects``, each as one version. A restarted load replaces its own
    version and nothing else. Returns one row per feed trade with its normalised side,
    validity and ordered reasons. See :func:`stored_trades` for the resulting table.
    """
    side = F.upper(F.trim(F.col("v_side")))
    labelled = T.label_rejects(
        feed.withColumn("v_side", side),
        [
            ("bad_side", ~is_true(F.col("v_side").isin("L", "S"))),
            ("null_notional", F.col("n_notional").isNull()),
            (
                "bad_maturity",
                F.col("d_maturity_date").isNull() | (F.col("d_maturity_date") < F.col("fic_mis_date")),
            ),
        ],
    ).withColumnRenamed("loaded", "valid")
    staged = written(labelled, "trade_feed")
    T.write_version(staged.filter("valid").select(*feed.columns), os.path.join(table_path, "trades"), load)
    T.write_version(staged.filter("NOT valid").drop("valid"), os.path.join(table_path, "rejects"), load)
    return staged


def stored_trades(spark: SparkSession, table_path: str) -> DataFrame:
    """The trade table after all loads: of each trade key, the row loaded last."""
    loads = T.read_versions(spark, os.path.join(table_path, "trades"), SCHEMAS["otc_trades"])
    return T.latest_per_key(loads, ["n_trade_skey"], ["version"]).drop("version")


def trades_load_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade feed load with side normalisation, quarantine of invalid trades and keyed upsert."""
    out = load_trades(spark, _trades(spark, base_dir), new_work_dir(spark, "otc_trades"))
    return out.select("n_trade_skey", "v_side", "valid", "reasons")


TRADES_LOAD_VALIDATE_SQL = """
SELECT n_trade_skey, upper(trim(v_side)) AS v_side,
       len(r) = 0 AS valid, r AS reasons FROM (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(upper(trim(v_side)) IN ('L','S'), false) THEN 'bad_side' END,
      CASE WHEN n_notional IS NULL THEN 'null_notional' END,
      CASE WHEN d_maturity_date IS NULL OR d_maturity_date < fic_mis_date THEN 'bad_maturity' END],
      lambda x: x IS NOT NULL) AS r
  FROM otc_trades)
"""
