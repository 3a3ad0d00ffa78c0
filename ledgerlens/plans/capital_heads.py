"""Capital jobs over the run-scoped head fact (``acct_heads``) and run settings.

Every job evaluates its formulas for all scopes at once: a scope is a run,
reporting date, entity, GAAP and forecast date. Head codes, rates and caps
are module constants passed to the operators, so a bank with another chart
of heads changes arguments, not code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_true
from ledgerlens.operators import heads as H
from ledgerlens.operators import relational as R
from ledgerlens.operators import tables as T
from ledgerlens.operators import trace as V
from ledgerlens.operators.formulas import recalculate
from ledgerlens.plans.lineage import head_derivations
from ledgerlens.session import checkpoint_root, new_work_dir, written
from ledgerlens.sources.warehouse import HEAD_SCOPE, read_table

# Run settings that become columns, keyed by the exact parameter name.
RUN_SETTINGS = {
    "RUN_DEFINITION": "run_definition",
    "RUN_TYPE": "run_type",
    "ENTITY": "entity",
    "CONSOLIDATION": "consolidation",
    "REPORTING_CCY": "reporting_ccy",
    "GAAP": "gaap",
    "CONFIG_ID": "config_id",
    "FIC_MIS_DATE": "fic_mis_date",
}
# Settings that must agree between a run and the run it takes prior values from.
PRIOR_RUN_MATCH = ["run_definition", "consolidation", "reporting_ccy", "config_id"]

# Head codes read by the capital formulas.
WATERFALL_GROSS = ["CAP030", "CAP031", "CAP032"]
WATERFALL_DEDUCTIONS = ["CAP033", "CAP034", "CAP035"]
RATIO_HEADS = {"cet1": "CAP040", "at1": "CAP041", "t2": "CAP042", "rwa": "CAP050"}
THRESHOLD_CET1 = "CAP010"
THRESHOLD_ITEMS = ["CAP020", "CAP021"]
PROVISION_HEADS = {"general": "CAP060", "rwa_sa": "CAP061", "rwa_irb": "CAP062", "expected_loss": "CAP063"}
MINORITY_HEADS = {
    "cet1": "CAP070", "tier1": "CAP071", "total": "CAP072", "rwa": "CAP073",
    "third_cet1": "CAP074", "third_tier1": "CAP075", "third_total": "CAP076",
}
INVESTMENT_HEADS = {
    "cet1": "CAP010",
    "insignificant": {"CET1": "CAP080", "AT1": "CAP081", "T2": "CAP082"},
    "significant": {"CET1": "CAP083", "AT1": "CAP084", "T2": "CAP085"},
}
# Deduction heads under phase-in, with the risk weight of the part not deducted.
PHASE_IN_HEADS = {"CAP090": 0.0, "CAP091": 1.0, "CAP092": 2.5}
# Dated phase-in percentages (inclusive ranges); dates outside use 1.
PHASE_IN_SCHEDULE = [
    (dt.date(2022, 1, 1), dt.date(2022, 12, 31), 0.6),
    (dt.date(2023, 1, 1), dt.date(2023, 12, 31), 0.8),
]
# Minimum ratios and buffer rates.
MIN_CET1, MIN_TIER1, MIN_TOTAL = 0.045, 0.06, 0.08
CONSERVATION_BUFFER = 0.025
COUNTERCYCLICAL_BUFFER = 0.0
SYSTEMIC_BUFFER = 0.0
# Minimum capital conservation ratio by quartile of the required buffer.
CONSERVATION_QUARTILES = [1.0, 0.8, 0.6, 0.4]
# Regulatory caps on eligible general provisions.
SA_PROVISION_CAP = 0.0125
IRB_PROVISION_CAP = 0.006
# Required ratios of a subsidiary (minimum plus conservation buffer).
MINORITY_REQUIRED = {"cet1": 0.07, "tier1": 0.085, "total": 0.105}
INSIGNIFICANT_THRESHOLD = 0.10
SIGNIFICANT_THRESHOLD = 0.10


def _heads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "acct_heads")


def _per_scope(spark: SparkSession, base_dir: str, codes) -> DataFrame:
    return H.head_values(_heads(spark, base_dir), HEAD_SCOPE, list(codes))


def entity_key(code: Column) -> Column:
    """Entity key of a ledger entity code: ``LE07`` is entity 7 (NULL otherwise)."""
    digits = F.regexp_extract(code, r"^LE(\d+)$", 1)
    return F.when(digits != "", digits.cast("bigint"))


def _date_of(skey: str) -> Column:
    return F.to_date(F.col(skey).cast("string"), "yyyyMMdd")


# ---------------------------------------------------------------------------
# Run settings and prior periods
# ---------------------------------------------------------------------------


def run_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    params = read_table(spark, base_dir, "run_parameters")
    return R.pivot_parameters(params, "n_run_skey", "v_param_name", "v_param_value", RUN_SETTINGS)


def pivot_run_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run with a column per known setting (maximum on repeats)."""
    return run_settings(spark, base_dir).select("n_run_skey", *RUN_SETTINGS.values())


PIVOT_RUN_PARAMETERS_SQL = """
SELECT n_run_skey,
  max(CASE WHEN v_param_name = 'RUN_DEFINITION' THEN v_param_value END) AS run_definition,
  max(CASE WHEN v_param_name = 'RUN_TYPE' THEN v_param_value END) AS run_type,
  max(CASE WHEN v_param_name = 'ENTITY' THEN v_param_value END) AS entity,
  max(CASE WHEN v_param_name = 'CONSOLIDATION' THEN v_param_value END) AS consolidation,
  max(CASE WHEN v_param_name = 'REPORTING_CCY' THEN v_param_value END) AS reporting_ccy,
  max(CASE WHEN v_param_name = 'GAAP' THEN v_param_value END) AS gaap,
  max(CASE WHEN v_param_name = 'CONFIG_ID' THEN v_param_value END) AS config_id,
  max(CASE WHEN v_param_name = 'FIC_MIS_DATE' THEN v_param_value END) AS fic_mis_date
FROM run_parameters GROUP BY n_run_skey
"""

HEAD_KEY = ["n_run_skey", "n_mis_date_skey", "n_entity_skey", "n_cap_comp_group_skey",
            "n_gaap_skey", "n_forecast_date_skey", "v_std_acct_head_id"]


def prior_quarter_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each head's value at the previous quarter end from a like-for-like run, else 0.

    A prior run must share definition, consolidation, reporting currency and
    configuration (NULL settings never match). Among several such runs the
    largest run key wins; its value is the head's total over forecast dates.
    """
    heads = _heads(spark, base_dir)
    values = heads.groupBy(*HEAD_KEY).agg(F.sum(H.HEAD_AMOUNT).alias("amt"))
    settings = run_settings(spark, base_dir).select("n_run_skey", *PRIOR_RUN_MATCH)
    prev_end = F.date_sub(F.trunc(_date_of("n_mis_date_skey"), "quarter"), 1)
    current = values.join(settings, "n_run_skey", "left").withColumn(
        "_prev_skey", F.date_format(prev_end, "yyyyMMdd").cast("bigint")
    )
    same = ["n_entity_skey", "n_cap_comp_group_skey", "n_gaap_skey", "v_std_acct_head_id"]
    # Of the runs with equal settings only the largest is joined, so each value meets one row.
    prior = (
        values.groupBy("n_run_skey", "n_mis_date_skey", *same)
        .agg(F.coalesce(F.sum("amt"), F.lit(0)).alias("_amt"))
        .join(settings.dropna(subset=PRIOR_RUN_MATCH), "n_run_skey")
        .groupBy(F.col("n_mis_date_skey").alias("_prev_skey"), *same, *PRIOR_RUN_MATCH)
        .agg(F.max_by("_amt", "n_run_skey").alias("_prior_amt"))
    )
    return current.join(prior, ["_prev_skey", *same, *PRIOR_RUN_MATCH], "left").select(
        "n_run_skey", "n_mis_date_skey", "n_entity_skey", "n_cap_comp_group_skey",
        "n_gaap_skey", "n_forecast_date_skey", "v_std_acct_head_id",
        F.coalesce("_prior_amt", F.lit(0)).cast(H.OUT).alias("prior_amt"),
    )


PRIOR_QUARTER_VALUE_SQL = """
WITH s AS (
  SELECT n_run_skey,
    max(CASE WHEN v_param_name = 'RUN_DEFINITION' THEN v_param_value END) AS d,
    max(CASE WHEN v_param_name = 'CONSOLIDATION' THEN v_param_value END) AS c,
    max(CASE WHEN v_param_name = 'REPORTING_CCY' THEN v_param_value END) AS r,
    max(CASE WHEN v_param_name = 'CONFIG_ID' THEN v_param_value END) AS g
  FROM run_parameters GROUP BY n_run_skey),
v AS (
  SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_cap_comp_group_skey, n_gaap_skey,
         n_forecast_date_skey, v_std_acct_head_id, sum(n_std_acct_head_amt) AS amt
  FROM acct_heads GROUP BY ALL),
p AS (
  SELECT v.n_run_skey, n_mis_date_skey, n_entity_skey, n_cap_comp_group_skey, n_gaap_skey,
         v_std_acct_head_id, coalesce(sum(amt), 0) AS amt, d, c, r, g
  FROM v JOIN s USING (n_run_skey)
  GROUP BY v.n_run_skey, n_mis_date_skey, n_entity_skey, n_cap_comp_group_skey, n_gaap_skey,
           v_std_acct_head_id, d, c, r, g),
cur AS (
  SELECT v.*, s.d, s.c, s.r, s.g,
    CAST(strftime(date_trunc('quarter', make_date(CAST(n_mis_date_skey // 10000 AS INT),
      CAST((n_mis_date_skey // 100) % 100 AS INT), CAST(n_mis_date_skey % 100 AS INT))) - INTERVAL 1 DAY,
      '%Y%m%d') AS BIGINT) AS prev_q
  FROM v LEFT JOIN s USING (n_run_skey)),
m AS (
  SELECT cur.n_run_skey, cur.n_mis_date_skey, cur.n_entity_skey, cur.n_cap_comp_group_skey,
         cur.n_gaap_skey, cur.n_forecast_date_skey, cur.v_std_acct_head_id,
         arg_max(p.amt, p.n_run_skey) AS pamt, max(p.n_run_skey) AS prun
  FROM cur LEFT JOIN p
    ON p.n_mis_date_skey = cur.prev_q AND p.n_entity_skey = cur.n_entity_skey
   AND p.n_cap_comp_group_skey = cur.n_cap_comp_group_skey AND p.n_gaap_skey = cur.n_gaap_skey
   AND p.v_std_acct_head_id = cur.v_std_acct_head_id
   AND p.d = cur.d AND p.c = cur.c AND p.r = cur.r AND p.g = cur.g
  GROUP BY ALL)
SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_cap_comp_group_skey, n_gaap_skey,
       n_forecast_date_skey, v_std_acct_head_id,
       CAST(CASE WHEN prun IS NULL THEN 0 ELSE pamt END AS DECIMAL(38,11)) AS prior_amt
FROM m
"""


# ---------------------------------------------------------------------------
# Derived heads, waterfall, ratios, thresholds
# ---------------------------------------------------------------------------

# Derived heads: D1 = CAP001 - CAP002 and D2 = max(CAP003 - CAP004, 0) per
# component group; D3 = CAP005 summed over all groups of the scope.
def derived_group_heads() -> dict:
    first, second = (H.value_or_null(a) - H.value_or_null(b) for a, b in (("CAP001", "CAP002"), ("CAP003", "CAP004")))
    return {
        "D1": (first, ["CAP001", "CAP002"]),
        "D2": (F.when(second.isNotNull(), F.greatest(second, F.lit(0).cast(H.WORK))), ["CAP003", "CAP004"]),
    }


DERIVED_SCOPE_SUMS = {"D3": "CAP005"}


def derive_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Derived heads per scope: differences, floored differences and group sums."""
    out = H.derive_heads(_heads(spark, base_dir), HEAD_SCOPE, derived_group_heads(), DERIVED_SCOPE_SUMS)
    return out.select(*HEAD_SCOPE, H.GROUP, "head", "amount")


DERIVE_HEADS_SQL = """
WITH v AS (
  SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey,
         n_cap_comp_group_skey, v_std_acct_head_id AS h, sum(n_std_acct_head_amt) AS amt
  FROM acct_heads WHERE v_std_acct_head_id IN ('CAP001','CAP002','CAP003','CAP004','CAP005')
  GROUP BY ALL),
g AS (
  SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey, n_cap_comp_group_skey,
    CASE WHEN bool_or(h='CAP001') THEN max(CASE WHEN h='CAP001' THEN amt END) ELSE 0 END AS a1, CASE WHEN bool_or(h='CAP002') THEN max(CASE WHEN h='CAP002' THEN amt END) ELSE 0 END AS a2,
    CASE WHEN bool_or(h='CAP003') THEN max(CASE WHEN h='CAP003' THEN amt END) ELSE 0 END AS a3, CASE WHEN bool_or(h='CAP004') THEN max(CASE WHEN h='CAP004' THEN amt END) ELSE 0 END AS a4,
    bool_or(h IN ('CAP001','CAP002')) AS p12, bool_or(h IN ('CAP003','CAP004')) AS p34
  FROM v GROUP BY ALL)
SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey, n_cap_comp_group_skey,
       'D1' AS head, CAST(a1 - a2 AS DECIMAL(38,11)) AS amount FROM g WHERE p12
UNION ALL
SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey, n_cap_comp_group_skey,
       'D2', CAST(CASE WHEN a3 - a4 < 0 THEN 0 ELSE a3 - a4 END AS DECIMAL(38,11)) FROM g WHERE p34
UNION ALL
SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey, NULL,
       'D3', CAST(sum(amt) AS DECIMAL(38,11)) FROM v WHERE h = 'CAP005'
GROUP BY n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey
"""


def _scope_sql(codes) -> str:
    cols = ",\n    ".join(
        f"coalesce(sum(CASE WHEN v_std_acct_head_id = '{c}' THEN n_std_acct_head_amt END), 0) AS {c}"
        for c in codes
    )
    quoted = ", ".join(f"'{c}'" for c in codes)
    return (
        "SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey,\n    "
        + cols
        + f"\n  FROM acct_heads WHERE v_std_acct_head_id IN ({quoted}) GROUP BY ALL"
    )


def capital_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net tiers after deductions, with shortfalls falling from T2 to AT1 to CET1."""
    per_scope = _per_scope(spark, base_dir, WATERFALL_GROSS + WATERFALL_DEDUCTIONS)
    out = H.capital_waterfall(per_scope, WATERFALL_GROSS, WATERFALL_DEDUCTIONS)
    return out.select(*HEAD_SCOPE, "net_cet1", "net_at1", "net_t2")


CAPITAL_WATERFALL_SQL = """
WITH s AS (""" + _scope_sql(WATERFALL_GROSS + WATERFALL_DEDUCTIONS) + """),
t AS (SELECT *, greatest(CAP035 - CAP032, 0) AS s2 FROM s),
u AS (SELECT *, greatest(CAP034 + s2 - CAP031, 0) AS s1 FROM t)
SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey,
  CAST(greatest(CAP030 - CAP033 - s1, 0) AS DECIMAL(38,11)) AS net_cet1,
  CAST(greatest(CAP031 - CAP034 - s2, 0) AS DECIMAL(38,11)) AS net_at1,
  CAST(greatest(CAP032 - CAP035, 0) AS DECIMAL(38,11)) AS net_t2
FROM u
"""


def capital_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """CET1, tier 1, T2 and total capital ratios per scope."""
    per_scope = _per_scope(spark, base_dir, RATIO_HEADS.values())
    out = H.capital_ratios(per_scope, **RATIO_HEADS)
    return out.select(*HEAD_SCOPE, "cet1_ratio", "tier1_ratio", "t2_ratio", "total_ratio")


CAPITAL_RATIOS_SQL = """
WITH s AS (""" + _scope_sql(list(RATIO_HEADS.values())) + """)
SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey,
  CASE WHEN CAP050 = 0 THEN 0 ELSE CAP040::DOUBLE / CAP050::DOUBLE END AS cet1_ratio,
  CASE WHEN CAP050 = 0 THEN 0 ELSE (CAP040 + CAP041)::DOUBLE / CAP050::DOUBLE END AS tier1_ratio,
  CASE WHEN CAP050 = 0 THEN 0 ELSE CAP042::DOUBLE / CAP050::DOUBLE END AS t2_ratio,
  CASE WHEN CAP050 = 0 THEN 0 ELSE (CAP040 + CAP041 + CAP042)::DOUBLE / CAP050::DOUBLE END AS total_ratio
FROM s
"""


def threshold_deductions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Threshold items capped individually and in aggregate against CET1."""
    per_scope = _per_scope(spark, base_dir, [THRESHOLD_CET1, *THRESHOLD_ITEMS]).filter(
        is_true(F.col(H.has(THRESHOLD_CET1)))
    )
    out = H.threshold_deductions(per_scope, THRESHOLD_CET1, THRESHOLD_ITEMS)
    return out.select(*HEAD_SCOPE, "deducted", "rwa")


THRESHOLD_DEDUCTIONS_SQL = """
WITH s AS (
  SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey,
    coalesce(sum(CASE WHEN v_std_acct_head_id = 'CAP010' THEN n_std_acct_head_amt END), 0)::DOUBLE AS c,
    coalesce(sum(CASE WHEN v_std_acct_head_id = 'CAP020' THEN n_std_acct_head_amt END), 0)::DOUBLE AS i1,
    coalesce(sum(CASE WHEN v_std_acct_head_id = 'CAP021' THEN n_std_acct_head_amt END), 0)::DOUBLE AS i2,
    bool_or(v_std_acct_head_id = 'CAP010') AS has_c
  FROM acct_heads WHERE v_std_acct_head_id IN ('CAP010','CAP020','CAP021') GROUP BY ALL),
k AS (SELECT *, least(i1, 0.1 * c) AS k1, least(i2, 0.1 * c) AS k2 FROM s WHERE has_c),
f AS (SELECT *, CASE WHEN k1 + k2 = 0 THEN 0 ELSE least(1, 0.15 * c / (k1 + k2)) END AS sc FROM k)
SELECT n_run_skey, n_mis_date_skey, n_entity_skey, n_gaap_skey, n_forecast_date_skey,
       i1 + i2 - (k1 * sc + k2 * sc) AS deducted, 2.5 * (k1 * sc + k2 * sc) AS rwa
FROM f
"""


# ---------------------------------------------------------------------------
# Provisions, minority interest, investments, phase-in, buffers
# ---------------------------------------------------------------------------


def eligible_provisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """General provisions split by RWA share and capped per approach.

    The standardised share is eligible up to 1.25% of standardised RWA; the
    internal-ratings share counts only above expected loss, up to 0.6% of
    internal-ratings RWA. Scopes without a general provision are skipped.
    """
    p = PROVISION_HEADS
    s = _per_scope(spark, base_dir, p.values()).filter(is_true(F.col(H.has(p["general"]))))
    gp, sa, irb, el = (H.value(p[k]).cast("double") for k in ("general", "rwa_sa", "rwa_irb", "expected_loss"))
    total_rwa = sa + irb
    gp_sa = F.when(total_rwa == 0, gp).otherwise(gp * sa / total_rwa)
    gp_irb = gp - gp_sa
    eligible_sa = F.greatest(F.least(gp_sa, F.lit(SA_PROVISION_CAP) * sa), F.lit(0.0))
    excess_irb = F.greatest(gp_irb - el, F.lit(0.0))
    eligible_irb = F.greatest(F.least(excess_irb, F.lit(IRB_PROVISION_CAP) * irb), F.lit(0.0))
    return s.select(
        *HEAD_SCOPE,
        gp_sa.alias("provision_sa"),
        gp_irb.alias("provision_irb"),
        eligible_sa.alias("eligible_sa"),
        eligible_irb.alias("eligible_irb"),
        (eligible_sa + eligible_irb).alias("eligible_total"),
    )


def minority_interest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minority-interest deduction per tier from a subsidiary's surplus capital.

    Required capital = required ratio x RWA. Surplus = capital - required,
    floored at 0 for CET1 only. The deduction is the surplus times the
    third-party share of the tier; AT1 and T2 deductions are the differences
    between the tier-1 and total deductions and the tier below.
    """
    m = MINORITY_HEADS
    s = _per_scope(spark, base_dir, m.values()).filter(
        is_true(F.col(H.has(m["cet1"]))) | is_true(F.col(H.has(m["tier1"]))) | is_true(F.col(H.has(m["total"])))
    )
    rwa = H.value(m["rwa"]).cast("double")

    def deduction(tier: str, third: str, floor: bool) -> Column:
        cap = H.value(m[tier]).cast("double")
        surplus = cap - F.lit(MINORITY_REQUIRED[tier]) * rwa
        if floor:
            surplus = F.greatest(surplus, F.lit(0.0))
        share = F.when(cap == 0, F.lit(0.0)).otherwise(H.value(m[third]).cast("double") / cap)
        return surplus * share

    d_cet1 = deduction("cet1", "third_cet1", True)
    d_t1 = deduction("tier1", "third_tier1", False)
    d_total = deduction("total", "third_total", False)
    return s.select(
        *HEAD_SCOPE,
        d_cet1.alias("deduction_cet1"),
        (d_t1 - d_cet1).alias("deduction_at1"),
        (d_total - d_t1).alias("deduction_t2"),
    )


def investment_deductions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deductions for holdings in financial entities outside the consolidation.

    Insignificant holdings: their total above 10% of CET1 is deducted, spread
    over the holdings (component groups) and tiers in proportion to each
    holding. Significant holdings: CET1 holdings above 10% of CET1 are
    deducted; AT1 and T2 holdings in full. One row per scope, group and tier.
    """
    inv = INVESTMENT_HEADS
    heads = _heads(spark, base_dir)
    codes = [inv["cet1"], *inv["insignificant"].values(), *inv["significant"].values()]
    tiers = list(inv["insignificant"].keys())
    per_group = H.head_values(heads, [*HEAD_SCOPE, H.GROUP], codes)
    # Scope totals, aggregated and joined back instead of a window.
    scope = per_group.groupBy(*HEAD_SCOPE).agg(
        F.sum(F.col(inv["cet1"])).alias("_cet1"),
        *[F.sum(F.col(c)).alias(f"_ins_{c}") for c in inv["insignificant"].values()],
        *[F.sum(F.col(c)).alias(f"_sig_{c}") for c in inv["significant"].values()],
    )
    j = per_group.join(scope, HEAD_SCOPE)
    cet1 = F.coalesce(F.col("_cet1"), F.lit(0)).cast("double")
    ins_total = sum(
        (F.coalesce(F.col(f"_ins_{c}"), F.lit(0)).cast("double") for c in inv["insignificant"].values()),
        F.lit(0.0),
    )
    ins_excess = F.greatest(ins_total - F.lit(INSIGNIFICANT_THRESHOLD) * cet1, F.lit(0.0))
    sig_cet1_total = F.coalesce(F.col(f"_sig_{inv['significant']['CET1']}"), F.lit(0)).cast("double")
    sig_cet1_excess = F.greatest(sig_cet1_total - F.lit(SIGNIFICANT_THRESHOLD) * cet1, F.lit(0.0))
    rows = []
    for tier in tiers:
        ins = H.value(inv["insignificant"][tier]).cast("double")
        sig = H.value(inv["significant"][tier]).cast("double")
        ins_part = F.when(ins_total == 0, F.lit(0.0)).otherwise(ins_excess * ins / ins_total)
        if tier == "CET1":
            sig_part = F.when(sig_cet1_total == 0, F.lit(0.0)).otherwise(sig_cet1_excess * sig / sig_cet1_total)
        else:
            sig_part = sig
        rows.append(F.struct(F.lit(tier).alias("tier"), ins_part.alias("insignificant"), sig_part.alias("significant")))
    return j.select(*HEAD_SCOPE, H.GROUP, F.explode(F.array(*rows)).alias("_t")).select(
        *HEAD_SCOPE, H.GROUP, "_t.tier", "_t.insignificant", "_t.significant",
        (F.col("_t.insignificant") + F.col("_t.significant")).alias("deduction"),
    )


def phase_in(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deductions under phase-in: a dated percentage is deducted (default 1), the
    rest is risk weighted by head (0, 1 or 2.5)."""
    heads = _heads(spark, base_dir).filter(F.col(H.HEAD_ID).isin(list(PHASE_IN_HEADS)))
    amounts = heads.groupBy(*HEAD_SCOPE, H.HEAD_ID).agg(F.sum(H.HEAD_AMOUNT).alias("amount")).withColumn(
        "_date", _date_of("n_mis_date_skey")
    )
    # The dated schedule is a short constant list: it becomes one CASE
    # expression (no join), and the head weights a map lookup.
    pct = None
    for start, end, value in PHASE_IN_SCHEDULE:
        cond = F.col("_date").between(F.lit(start), F.lit(end))
        pct = F.when(cond, F.lit(value)) if pct is None else pct.when(cond, F.lit(value))
    weights = F.create_map(*[x for h, w in PHASE_IN_HEADS.items() for x in (F.lit(h), F.lit(w))])
    dated = amounts.withColumns({"pct": pct, "risk_weight": weights[F.col(H.HEAD_ID)]})
    pct = F.coalesce(F.col("pct"), F.lit(1.0))
    amount = F.col("amount").cast("double")
    return dated.select(
        *HEAD_SCOPE,
        F.col(H.HEAD_ID).alias("head"),
        amount.alias("amount"),
        pct.alias("phase_in_pct"),
        (amount * pct).alias("deducted"),
        (amount * (F.lit(1.0) - pct)).alias("remaining"),
        "risk_weight",
        (amount * (F.lit(1.0) - pct) * F.col("risk_weight")).alias("rwa"),
    )


def capital_buffers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buffer position per scope.

    The CET1 available for buffers is the smallest margin above the minimum
    CET1, tier-1 and total ratios (floored at 0). Required buffer amounts are
    their rates times RWA; the excess (or shortfall, negative) compares the
    available buffer amount with the requirement. The minimum conservation
    ratio comes from the quartile of the required buffer that the CET1 ratio
    falls in, counted from max(minimum CET1, 4.5%); above the top quartile no
    conservation applies, and a scope without RWA keeps the default 1.
    """
    per_scope = _per_scope(spark, base_dir, RATIO_HEADS.values())
    r = H.capital_buffers(
        H.capital_ratios(per_scope, **RATIO_HEADS), RATIO_HEADS["rwa"],
        (MIN_CET1, MIN_TIER1, MIN_TOTAL),
        {"conservation": CONSERVATION_BUFFER, "countercyclical": COUNTERCYCLICAL_BUFFER,
         "systemic": SYSTEMIC_BUFFER},
        CONSERVATION_QUARTILES,
    )
    return r.select(
        *HEAD_SCOPE, "cet1_ratio", "available_buffer_ratio", "available_buffer", "conservation_buffer",
        "countercyclical_buffer", "systemic_buffer", "required_buffer", "buffer_excess", "conservation_ratio",
    )


# ---------------------------------------------------------------------------
# Tracing a head across runs
# ---------------------------------------------------------------------------

TRACE_KEY = ["n_mis_date_skey", "n_entity_skey", "n_gaap_skey", "n_forecast_date_skey",
             H.GROUP, H.HEAD_ID]


def formula_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operands of the head formulas in the routine sources: ``head``, ``code`` and ``factor`` (1 or -1).

    A formula counts if all its codes occur in the heads table; of several for one head the
    first by file and line does.
    """
    known = _heads(spark, base_dir).select(F.col(H.HEAD_ID).alias("code")).distinct()
    formulas = head_derivations(spark, base_dir).filter("operator is null or (operator = '-' and right_code is not null)")
    place = ["file_path", "line_start"]
    unknown = formulas.select(*place, F.explode(F.array_compact(F.array("head", "left_code", "right_code"))).alias("code")).join(known, "code", "left_anti")
    one = formulas.join(unknown.select(*place).distinct(), place, "left_anti").groupBy("head").agg(F.min(F.struct("file_path", "line_start", "left_code", "right_code")).alias("f"))
    operands = F.array(F.struct(F.col("f.left_code").alias("code"), F.lit(1).alias("factor")), F.struct(F.col("f.right_code").alias("code"), F.lit(-1).alias("factor")))
    return one.select("head", F.inline(operands)).filter("code is not null")


def _recalculated(spark: SparkSession, base_dir: str, scope: list[str]) -> DataFrame:
    # Few rows share a scope and head, so they are dealt out by scope before they are added up.
    stored = _heads(spark, base_dir).repartition(*scope).groupBy(*scope, F.col(H.HEAD_ID).alias("head")).agg(
        F.coalesce(F.sum(H.HEAD_AMOUNT), F.lit(0)).cast(H.OUT).alias("stored"))
    return recalculate(stored, scope, formula_terms(spark, base_dir))


def recalculate_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every head with a formula in the routine sources, recomputed per scope, and where stored amounts go wrong."""
    return _recalculated(spark, base_dir, HEAD_SCOPE)


def head_run_steps(heads: DataFrame, recalculated: DataFrame) -> DataFrame:
    """Each head key's value in every run of its date and entity, in run order.

    A run that computed the date and entity but not the head is a step with
    no data. Where ``recalculated`` knows what a head's formula gives, the step is a
    calculation with this expectation, or an override if 0 is stored instead. Without a
    formula a run should reproduce the previous run's value, so the step is a copy.

    Most steps have no data. They come from each key's list of runs, so that only stored
    values are sorted and joined.
    """
    values = heads.repartition(*TRACE_KEY).groupBy(*TRACE_KEY, "n_run_skey").agg(
        F.sum(H.HEAD_AMOUNT).cast("double").alias("output"), F.count(F.lit(1)).alias("row_count")
    )
    place, whole = ["n_mis_date_skey", "n_entity_skey"], " and ".join(f"{c} is not null" for c in [*TRACE_KEY, "n_run_skey"])
    no_run = F.array(F.lit(None).cast("bigint"))
    runs = heads.groupBy(*place).agg(F.collect_set("n_run_skey").alias("runs"), F.max(F.col("n_run_skey").isNull()).alias("unnamed"))
    keys = values.groupBy(*TRACE_KEY).agg(F.collect_set(F.when(F.expr(whole), F.col("n_run_skey"))).alias("own"))
    absent = F.concat(F.array_except("runs", "own"), F.when(F.col("unnamed"), no_run).otherwise(F.slice(no_run, 1, 0)))
    # One row for each date and entity.
    without = keys.join(F.broadcast(runs), place).select(*TRACE_KEY, F.explode(absent).alias("n_run_skey"))
    computed = recalculated.filter("stored is not null and expected is not null").select(
        *[c for c in TRACE_KEY if c != H.HEAD_ID], "n_run_skey", F.col("head").alias(H.HEAD_ID), "expected", "status")
    steps = values.filter(whole).join(computed, [*TRACE_KEY, "n_run_skey"], "left").unionByName(without, allowMissingColumns=True)
    return steps.select(
        *TRACE_KEY,
        F.col("n_run_skey").alias("step"),
        F.when(F.col("status") == "override", "OVERRIDE").when(F.col("status").isNotNull(), "CALCULATION").otherwise("COPY").alias("kind"),
        "output",
        F.col("expected").cast("double").alias("expected"),
        F.col("row_count").isNotNull().alias("available"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
    )


def _head_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    scope = [*[c for c in TRACE_KEY if c != H.HEAD_ID], "n_run_skey"]
    return head_run_steps(_heads(spark, base_dir), _recalculated(spark, base_dir, scope))


def proof_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proof chain of every head key across its runs: inputs, expectations,
    origin and final value, delta and confidence."""
    steps = _head_steps(spark, base_dir)
    return V.proof_chain(steps.drop("row_count"), TRACE_KEY)


def locate_discrepancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """First run at which each head key's value goes wrong, and whether an override, a calculation or missing data did it.

    A head with a formula should have the formula's value in its last run, any other head
    the value of its first run.
    """
    checkpoint_root(spark)
    steps = _head_steps(spark, base_dir).checkpoint()
    last = F.max_by(F.struct("expected", "output"), "step")
    ordered = steps.filter(F.col("available")).groupBy(*TRACE_KEY).agg(
        F.coalesce(last["expected"], F.min_by("output", "step")).alias("expected"), last["output"].alias("actual")
    )
    return V.locate_discrepancy(steps, ordered, TRACE_KEY)


# ---------------------------------------------------------------------------
# Quarter close
# ---------------------------------------------------------------------------


def ledger_fed_heads(heads: DataFrame, ledger_heads: DataFrame, shortfall: DataFrame) -> DataFrame:
    """Capital heads of every scope, with the ledger's figures in place of stored ones.

    Setup head ``CAPH030`` of a date and entity (``LE07`` is entity 7) becomes head ``CAP030``
    in each scope of that date and entity. The provision shortfall adds to the CET1 deductions.
    """
    place = ["n_mis_date_skey", "n_entity_skey"]

    def placed(rows: DataFrame, head: Column, amount: str) -> DataFrame:
        return rows.select(
            F.date_format("fic_mis_date", "yyyyMMdd").cast("bigint").alias("n_mis_date_skey"),
            entity_key(F.col("v_lv_code")).alias("n_entity_skey"), head.alias(H.HEAD_ID),
            F.col(amount).cast("decimal(30,11)").alias(H.HEAD_AMOUNT),
        )

    fed = placed(ledger_heads, F.regexp_replace("v_cap_head_cd", "^CAPH", "CAP"), "n_amount")
    stored = heads.join(fed, [*place, H.HEAD_ID], "left_anti").select(*HEAD_SCOPE, H.GROUP, H.HEAD_ID, H.HEAD_AMOUNT)
    added = fed.unionByName(placed(shortfall, F.lit(WATERFALL_DEDUCTIONS[0]), "n_balance"))
    scopes = heads.select(*HEAD_SCOPE).distinct()
    return stored.unionByName(scopes.join(added, place), allowMissingColumns=True)


def capital_quarter_close(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Quarter-end capital run: from ledger and positions to ratios and buffers.

    Ledger balances are summed into heads by code range, and past-due positions give the
    provision shortfall; both feed the heads of every quarter-end scope. From those come the
    derived heads, the tiers net of deductions, the threshold deductions, and the ratios of
    what is left to the risk-weighted assets. The result is written per run.
    """
    from ledgerlens.plans import ledger

    quarter_end = F.month(_date_of("n_mis_date_skey")).isin(3, 6, 9, 12)
    heads = written(ledger_fed_heads(
        _heads(spark, base_dir).filter(quarter_end), ledger.heads_from_ledger(spark, base_dir), ledger.provision_shortfall_head(spark, base_dir)
    ), "quarter_heads")
    codes = sorted({*WATERFALL_GROSS, *WATERFALL_DEDUCTIONS, RATIO_HEADS["rwa"], THRESHOLD_CET1, *THRESHOLD_ITEMS})
    derived = H.derive_heads(heads, HEAD_SCOPE, derived_group_heads(), DERIVED_SCOPE_SUMS).groupBy(*HEAD_SCOPE).agg(
        F.sum("amount").alias("derived_total")
    )
    tiers = H.capital_waterfall(H.head_values(heads, HEAD_SCOPE, codes), WATERFALL_GROSS, WATERFALL_DEDUCTIONS)
    # Without own capital nothing is kept, so negative amounts count as 0 here.
    floored = tiers.withColumns({c: F.greatest(H.value(c), F.lit(0).cast(H.WORK)) for c in (THRESHOLD_CET1, *THRESHOLD_ITEMS)})
    reduced = H.threshold_deductions(floored, THRESHOLD_CET1, THRESHOLD_ITEMS).withColumnsRenamed(
        {"rwa": "threshold_rwa", "deducted": "threshold_deducted"}
    ).withColumns({
        "cet1_capital": F.greatest(F.col("net_cet1") - F.col("threshold_deducted").cast(H.WORK), F.lit(0).cast(H.WORK)),
        "total_rwa": H.value(RATIO_HEADS["rwa"]) + F.col("threshold_rwa").cast(H.WORK),
    })
    buffers = H.capital_buffers(
        H.capital_ratios(reduced, "cet1_capital", "net_at1", "net_t2", "total_rwa"),
        "total_rwa",
        (MIN_CET1, MIN_TIER1, MIN_TOTAL),
        {"conservation": CONSERVATION_BUFFER, "countercyclical": COUNTERCYCLICAL_BUFFER, "systemic": SYSTEMIC_BUFFER},
        CONSERVATION_QUARTILES,
    )
    settings = run_settings(spark, base_dir).select("n_run_skey", "run_definition", "run_type", "consolidation")
    out = buffers.join(derived, HEAD_SCOPE, "left").join(settings, "n_run_skey", "left").select(
        *HEAD_SCOPE, "run_definition", "run_type", "consolidation", "net_cet1", "net_at1", "net_t2", "threshold_deducted",
        "threshold_rwa", "derived_total", "cet1_capital", "total_rwa", "cet1_ratio", "tier1_ratio", "t2_ratio", "total_ratio",
        "buffer_excess", "conservation_ratio",
    )
    return written(out.hint("rebalance", "n_run_skey"), "capital_quarter_close", target)


# ---------------------------------------------------------------------------
# Ownership
# ---------------------------------------------------------------------------


def _entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each entity's approach and shareholding; an entity outside regulation has its own approach."""
    approach = F.when(F.col("f_regulatory_entity_ind") == "N", H.NOT_REGULATED).otherwise(F.coalesce("v_consl_approach", F.lit("NONE")))
    return read_table(spark, base_dir, "entity_master").select(
        "n_entity_skey", approach.alias("approach"), F.col("n_shareholding_percent").cast("double").alias("share")
    )


def consolidate_ownership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head amounts per scope, scaled by the entity's effective shareholding."""
    amounts = _heads(spark, base_dir).groupBy(*HEAD_SCOPE, H.HEAD_ID).agg(F.sum(H.HEAD_AMOUNT).alias("amount"))
    return H.consolidate_ownership(amounts, _entities(spark, base_dir), "n_entity_skey", "amount")


def significant_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group's stake in each outside party per quarter end, and whether it is significant."""
    holdings = read_table(spark, base_dir, "party_holdings").select(
        "fic_mis_date", "n_entity_skey", F.col("v_party_code").alias("party"),
        F.coalesce(F.col("n_shareholding_percent").cast("double"), F.lit(0.0)).alias("direct_stake"),
    )
    owned = H.consolidate_ownership(holdings, _entities(spark, base_dir), "n_entity_skey", "direct_stake")
    return H.significant_holdings(owned, ["fic_mis_date"])
