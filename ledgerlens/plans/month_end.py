"""Month-end jobs: book reconciliation, credit and operational risk, and the staging run.

Each job writes its tables and returns what it wrote. They last below the folder ``target``, one
version per run; without it they stand in the session's shared work folder and end with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_true, money
from ledgerlens.operators import staging
from ledgerlens.operators.capital import build_exposures
from ledgerlens.operators.tables import latest_per_key
from ledgerlens.session import written
from ledgerlens.sources.warehouse import read_table

SNAPSHOT_KEY = ["fic_mis_date", "v_account_number", "v_lv_code"]

# ---------------------------------------------------------------------------
# Reconciliation
# ---------------------------------------------------------------------------

# Largest difference between the books that still counts as equal.
TOLERANCE = "0.01"


def reconcile_books(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Ledger and position totals per date, entity and ledger code, with every break.

    Of each account snapshot only the latest version counts. Codes are compared without
    blanks around them. Rows that don't match also go to a table of breaks.
    """
    code = F.trim("v_gl_code").alias("v_gl_code")
    key = ["fic_mis_date", "v_lv_code", "v_gl_code"]
    # Smallest first: latest load, then larger balance, then smaller code with null last.
    version = F.struct(
        (-F.unix_micros("load_ts")).alias("age"), (-F.col("n_eop_bal")).alias("owed"), F.col("v_gl_code").isNull().alias("no_code"), "v_gl_code"
    )
    positions = (
        read_table(spark, base_dir, "product_positions").select(*SNAPSHOT_KEY, code, "load_ts", "n_eop_bal")
        .groupBy(*SNAPSHOT_KEY).agg(F.min(version).alias("kept"))
        .select("fic_mis_date", "v_lv_code", "kept.v_gl_code", F.lit(None).alias("ledger"), (-F.col("kept.owed")).alias("position"))
    )
    ledger = read_table(spark, base_dir, "gl_data").select(
        "fic_mis_date", "v_lv_code", code, F.coalesce("n_amount_lcy", F.lit(0)).alias("ledger"), F.lit(None).alias("position")
    )
    totals = ledger.union(positions).groupBy(*key).agg(
        money(F.sum("ledger")).alias("ledger_total"), money(F.sum("position")).alias("position_total")
    )
    diff = money(F.coalesce("ledger_total", F.lit(0)) - F.coalesce("position_total", F.lit(0)))
    status = (
        F.when(F.col("position_total").isNull(), "ledger_only").when(F.col("ledger_total").isNull(), "positions_only")
        .when(F.abs("diff") <= F.lit(TOLERANCE).cast("decimal(38,3)"), "matched").otherwise("break")
    )
    result = written(totals.withColumn("diff", diff).withColumn("status", status), "reconciliation")
    written(result.filter("status <> 'matched'"), "reconciliation_breaks", target)
    return result


RECONCILE_BOOKS_SQL = """
WITH p AS (
  SELECT fic_mis_date, v_lv_code, trim(v_gl_code) AS code, n_eop_bal FROM product_positions
  QUALIFY row_number() OVER (PARTITION BY fic_mis_date, v_account_number, v_lv_code
                             ORDER BY load_ts DESC, n_eop_bal DESC, trim(v_gl_code) NULLS LAST) = 1
), b AS (
  SELECT fic_mis_date, v_lv_code, trim(v_gl_code) AS code, coalesce(n_amount_lcy, 0) AS l, NULL AS p FROM gl_data
  UNION ALL SELECT fic_mis_date, v_lv_code, code, NULL, n_eop_bal FROM p
), t AS (SELECT fic_mis_date, v_lv_code, code AS v_gl_code, sum(l) AS l, sum(p) AS p FROM b GROUP BY ALL)
SELECT fic_mis_date, v_lv_code, v_gl_code, l AS ledger_total, p AS position_total, coalesce(l, 0) - coalesce(p, 0) AS diff,
       CASE WHEN p IS NULL THEN 'ledger_only' WHEN l IS NULL THEN 'positions_only'
            WHEN abs(l - p) <= 0.01 THEN 'matched' ELSE 'break' END AS status
FROM t
"""


# ---------------------------------------------------------------------------
# Credit risk
# ---------------------------------------------------------------------------

# Risk weight by party type; other types weigh 1, and past-due positions 1.5.
RISK_WEIGHTS = {"SOV": "0", "MDB": "0", "BANK": "0.5", "PSE": "0.5", "RETAIL": "0.75", "SME": "0.85"}
PAST_DUE_WEIGHT = "1.5"
ENABLED_FLAGS = ["Y", "YES", "1", "TRUE"]


def _weight(value: str) -> Column:
    return F.lit(value).cast("decimal(4,2)")


def credit_risk_rwa(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Credit exposure and risk-weighted assets per date, entity and party type.

    The latest version of each account snapshot counts, if it is enabled and its product
    makes an exposure. Every exposure is written with its weight.
    """
    raw = read_table(spark, base_dir, "product_positions").select(
        *SNAPSHOT_KEY, "load_ts", "n_eop_bal", "v_gl_code", "v_prod_code", "n_seniority", "f_exposure_enabled_ind", "f_past_due_flag"
    )
    latest = latest_per_key(raw, SNAPSHOT_KEY, ["load_ts", "n_eop_bal"])
    enabled = latest.filter(F.upper(F.trim("f_exposure_enabled_ind")).isin(ENABLED_FLAGS))
    types = read_table(spark, base_dir, "coa_details").groupBy("v_gl_code").agg(F.min("v_party_type_code").alias("party_type"))
    party_type = F.coalesce("party_type", F.lit("OTHER"))
    weight = F.when(is_true(F.rtrim("f_past_due_flag") == "Y"), _weight(PAST_DUE_WEIGHT))
    for name, value in RISK_WEIGHTS.items():
        weight = weight.when(F.col("party_type") == name, _weight(value))
    exposures = (
        build_exposures(enabled, rate=F.lit(1)).join(types, "v_gl_code", "left").withColumn("party_type", party_type)
        .select(*SNAPSHOT_KEY, "party_type", F.col("amount").alias("exposure"), weight.otherwise(_weight("1")).alias("risk_weight"))
    )
    return written(exposures, "credit_exposures", target).groupBy("fic_mis_date", "v_lv_code", "party_type").agg(
        F.count(F.lit(1)).alias("n_positions"), F.sum("exposure").cast("decimal(38,3)").alias("exposure"),
        F.sum(F.col("exposure") * F.col("risk_weight")).cast("decimal(38,5)").alias("rwa"),
    )


CREDIT_RISK_RWA_SQL = """
WITH p AS (
  SELECT * FROM product_positions
  QUALIFY row_number() OVER (PARTITION BY fic_mis_date, v_account_number, v_lv_code
                             ORDER BY load_ts DESC, n_eop_bal DESC, v_gl_code DESC NULLS LAST, v_prod_code DESC NULLS LAST,
                                      n_seniority DESC NULLS LAST, f_exposure_enabled_ind DESC NULLS LAST,
                                      f_past_due_flag DESC NULLS LAST) = 1
), t AS (SELECT v_gl_code, min(v_party_type_code) AS party_type FROM coa_details GROUP BY 1), e AS (
  SELECT fic_mis_date, v_lv_code, coalesce(party_type, 'OTHER') AS party_type, rtrim(f_past_due_flag) = 'Y' AS due,
         CASE WHEN v_prod_code = 'LEASE' OR (v_prod_code = 'LOAN' AND n_seniority IN (1, 2)) THEN n_eop_bal
              ELSE greatest(n_eop_bal, 0) END AS exposure
  FROM p LEFT JOIN t USING (v_gl_code)
  WHERE upper(trim(f_exposure_enabled_ind)) IN ('Y', 'YES', '1', 'TRUE') AND v_prod_code IN ('LOAN', 'CARD', 'BILL', 'LEASE')
)
SELECT fic_mis_date, v_lv_code, party_type, count(*) AS n_positions, sum(exposure) AS exposure,
       sum(exposure * CASE WHEN due THEN 1.5 WHEN party_type IN ('SOV', 'MDB') THEN 0 WHEN party_type IN ('BANK', 'PSE') THEN 0.5
                           WHEN party_type = 'RETAIL' THEN 0.75 WHEN party_type = 'SME' THEN 0.85 ELSE 1 END) AS rwa
FROM e GROUP BY ALL
"""


# ---------------------------------------------------------------------------
# Operational risk
# ---------------------------------------------------------------------------

OPERATIONAL_RISK_HEAD = "CAP170"


def operational_risk_capital(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Operational-risk charge and risk-weighted assets from three years of gross income.

    The years are the three latest that have ended by the reporting date. The basic charge
    is 15% of the mean income of the years with a gain. The standardised charge weights
    income by business line, and counts a year with a loss as 0. The risk-weighted assets
    are also written as a capital head.
    """
    scope = ["fic_mis_date", "v_lv_code", "v_gaap_code"]
    income = F.coalesce("n_annual_gross_income", F.lit(0))
    beta = F.lit(None).cast("decimal(4,2)")
    for line, factor in staging.BETA_FACTORS.items():
        beta = F.when(F.col("v_lob_code") == line, F.lit(str(factor)).cast("decimal(4,2)")).otherwise(beta)
    last_year = F.year(F.date_add("fic_mis_date", 1)) - 1
    age = last_year - F.year("d_financial_year")
    sums = read_table(spark, base_dir, "ops_income").groupBy(*scope).agg(
        *(F.coalesce(F.sum(F.when(age == n, income)), F.lit(0)).cast("double").alias(f"income_{n}") for n in range(3)),
        *(F.coalesce(F.sum(F.when(age == n, income * beta)), F.lit(0)).cast("double").alias(f"weighted_{n}") for n in range(3)),
    )
    gains = F.filter(F.array("income_0", "income_1", "income_2"), lambda x: x > 0)
    losses_as_zero = F.transform(F.array("weighted_0", "weighted_1", "weighted_2"), lambda x: F.greatest(x, F.lit(0.0)))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    charges = written(sums.select(
        *scope, F.when(F.size(gains) > 0, total(gains) / F.size(gains) * 0.15).otherwise(0.0).alias("basic_charge"),
        (total(losses_as_zero) / 3).alias("standard_charge"),
    ).withColumn("rwa", F.col("basic_charge") * 12.5), "operational_risk", target)
    written(charges.select(
        F.lit(OPERATIONAL_RISK_HEAD).alias("v_std_acct_head_id"), *scope, F.col("rwa").cast("decimal(30,11)").alias("n_std_acct_head_amt")
    ), "operational_risk_heads", target)
    return charges


OPERATIONAL_RISK_CAPITAL_SQL = """
WITH i AS (
  SELECT fic_mis_date, v_lv_code, v_gaap_code, coalesce(n_annual_gross_income, 0) AS income,
         year(fic_mis_date) - CASE WHEN strftime(fic_mis_date, '%m%d') = '1231' THEN 0 ELSE 1 END - year(d_financial_year) AS age,
         CASE WHEN v_lob_code IN ('CFN', 'TRS', 'PAS') THEN 0.18 WHEN v_lob_code IN ('CMB', 'AGS') THEN 0.15
              WHEN v_lob_code IN ('RTB', 'ASM', 'RBK') THEN 0.12 ELSE 0 END AS beta
  FROM ops_income
), y AS (
  SELECT fic_mis_date, v_lv_code, v_gaap_code, age BETWEEN 0 AND 2 AS counts, sum(income)::DOUBLE AS total,
         greatest(sum(income * beta)::DOUBLE, 0) AS weighted
  FROM i GROUP BY fic_mis_date, v_lv_code, v_gaap_code, age
), c AS (
  SELECT fic_mis_date, v_lv_code, v_gaap_code, coalesce(0.15 * avg(total) FILTER (counts AND total > 0), 0) AS basic_charge,
         coalesce(sum(weighted) FILTER (counts), 0) / 3 AS standard_charge
  FROM y GROUP BY ALL
)
SELECT *, 12.5 * basic_charge AS rwa FROM c
"""


# ---------------------------------------------------------------------------
# The staging run
# ---------------------------------------------------------------------------


def stage_month_end(
    gl: DataFrame, accounts: DataFrame, ranges: DataFrame, positions: DataFrame, income: DataFrame, mapping: DataFrame, as_of: dt.date,
    target: str | None = None,
) -> dict[str, DataFrame]:
    """All staging tables of one reporting date, each written before the next step reads it.

    Ledger rows come from the date's balances, and synthetic positions from those ledger
    rows. Capital heads sum the same ledger rows; the provision-shortfall head takes its
    balance from the past-due positions. Gross income is adjusted by the ledger's deductions
    and gets its beta factors.
    """
    at = F.col("fic_mis_date") == F.lit(as_of)
    keys = ["fic_mis_date", "v_gl_code", "v_lv_code", "v_branch_code", "v_ccy_code", "v_gaap_code", "v_prod_code"]
    ledger = written(staging.ledger_from_balances(gl.filter(at), keys, "n_amount_lcy", "n_amount_lcy", {"v_data_origin": "MAN-GL"}), "stage_ledger", target)
    synthetic = written(staging.positions_from_ledger(ledger, accounts), "stage_positions", target)
    shortfall_head = F.col("v_cap_head_cd") == "CAPH013"
    setup = written(staging.provision_shortfall(positions.filter(at), ranges, "CAPH013"), "stage_setup", target)
    shortfall = setup.filter(shortfall_head).select("fic_mis_date", "v_cap_head_cd", "v_lv_code", F.col("n_balance").alias("n_amount")).distinct()
    heads = written(staging.heads_from_ledger(ledger, ranges.filter(~shortfall_head)).unionByName(shortfall), "stage_heads", target)
    adjusted = staging.adjust_gross_income(income.filter(at), gl.filter(at), mapping)
    return {"ledger": ledger, "positions": synthetic, "heads": heads, "income": written(staging.assign_beta(adjusted), "stage_income", target)}


def month_end_staging(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stage the latest ledger date, and report each table's rows and total per entity."""
    names = ["gl_data", "coa_details", "capital_ranges", "product_positions", "ops_income", "lob_mapping"]
    gl, *others = (read_table(spark, base_dir, name) for name in names)
    tables = stage_month_end(gl, *others, as_of=gl.agg(F.max("fic_mis_date")).first()[0], target=target)
    amounts = {"ledger": "n_amount_lcy", "positions": "n_eop_bal", "heads": "n_amount", "income": "n_annual_gross_income"}
    report = None
    for name, table in tables.items():
        totals = table.groupBy("fic_mis_date", "v_lv_code").agg(F.count(F.lit(1)).alias("n_rows"), money(F.sum(amounts[name])).alias("total"))
        part = totals.select(F.lit(name).alias("stage"), "fic_mis_date", "v_lv_code", "n_rows", "total")
        report = part if report is None else report.union(part)
    return report
