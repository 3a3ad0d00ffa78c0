"""Staging pipelines: ledger balances, synthetic positions, heads and income.

These rebuild the data-preparation routines of a capital warehouse as
DataFrame transformations. Fixed setup tables (code ranges, mappings, beta
factors) are broadcast after a size check; fact tables are aggregated before
any join that would otherwise repeat them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_true, money
from ledgerlens.operators.relational import mapping_grid

# Operational-risk beta factor per business line (standardised approach).
BETA_FACTORS = {
    "CFN": 0.18,
    "TRS": 0.18,
    "PAS": 0.18,
    "CMB": 0.15,
    "AGS": 0.15,
    "RTB": 0.12,
    "ASM": 0.12,
    "RBK": 0.12,
}


def ledger_from_balances(
    balances: DataFrame,
    keys: Sequence[str],
    amount: str,
    out_amount: str,
    defaults: Mapping[str, str],
) -> DataFrame:
    """Ledger rows from balances: one sum per key, stamped with an origin and defaults.

    ``defaults`` maps output columns to constant values (origin tag, GAAP,
    consolidation flag, product). The sum is NULL when every balance is NULL.
    """
    out = balances.groupBy(*keys).agg(money(F.sum(amount)).alias(out_amount))
    return out.withColumns({c: F.lit(v) for c, v in defaults.items()})


def heads_from_ledger(
    ledger: DataFrame,
    ranges: DataFrame,
    date_col: str = "fic_mis_date",
    amount_col: str = "n_amount_lcy",
) -> DataFrame:
    """Sum ledger amounts into capital heads by inclusive text code ranges per entity.

    For every ledger date and every range row, the matching ledger amounts
    (same entity, ``from <= code <= to``, same branch when the range names
    one) are summed; overlapping ranges each count a row. A range's manual
    balance is added once per date, however many rows it matches, and a
    range with no match still contributes 0. Result: one row per
    (date, head, entity).

    The ranges are a fixed setup table and are broadcast; the ledger streams
    through one hash join with a ``between`` residual and is aggregated
    map-side. The per-date base (manual balances and zero rows) is a grid of
    ledger dates x heads, whose size is checked.
    """
    rng = ranges.select(
        F.col("v_cap_head_cd").alias("_head"),
        F.col("v_lv_code").alias("_lv"),
        F.col("v_branch_code").alias("_branch"),
        F.col("v_from_gl_code").alias("_from"),
        F.col("v_to_gl_code").alias("_to"),
        F.col("n_balance").alias("_bal"),
    )
    b = rng
    cond = (
        (F.col("v_lv_code") == F.col("_lv"))
        & (F.col("v_gl_code") >= F.col("_from"))
        & (F.col("v_gl_code") <= F.col("_to"))
        & (F.col("_branch").isNull() | (F.col("v_branch_code") == F.col("_branch")))
    )
    matched = (
        ledger.select(date_col, "v_lv_code", "v_gl_code", "v_branch_code", amount_col)
        .join(b, cond, "inner")
        .groupBy(date_col, "_head", "_lv")
        .agg(F.sum(amount_col).alias("_m"))
    )
    base = rng.groupBy("_head", "_lv").agg(
        F.sum(F.coalesce(F.col("_bal"), F.lit(0))).alias("_base")
    )
    grid = mapping_grid(ledger.select(date_col), base)
    out = grid.join(matched, [date_col, "_head", "_lv"], "left")
    return out.select(
        date_col,
        F.col("_head").alias("v_cap_head_cd"),
        F.col("_lv").alias("v_lv_code"),
        money(F.col("_base") + F.coalesce(F.col("_m"), F.lit(0))).alias("n_amount"),
    )


def adjust_gross_income(
    income: DataFrame,
    ledger: DataFrame,
    mapping: DataFrame,
    retail: str = "RTB",
    commercial: str = "CMB",
    listed: str = "LISTED",
    income_col: str = "n_annual_gross_income",
) -> DataFrame:
    """December gross-income adjustment per entity.

    With S the sum of ledger amounts over (ledger row, mapping row) pairs of
    retail or commercial deductions, r the largest deduction ratio over those
    pairs, and L the account-currency total of ledger rows whose code is
    mapped as listed: retail income becomes ``coalesce(income, 0) +
    round(S r, 2)`` and commercial income ``income + round(S, 2) -
    round(S r, 2) + L``, or 0 when any term is NULL. Only December dates of
    the income table are adjusted; all other rows pass unchanged.
    """
    dec = income.filter(F.month("fic_mis_date") == 12).select("fic_mis_date").distinct()
    gl = ledger.join(F.broadcast(dec), "fic_mis_date", "left_semi")
    ded_map = (
        mapping.filter(
            F.col("v_deduction_lob").isin(retail, commercial) & F.col("n_deduction_ratio").isNotNull()
        ).select(F.col("v_gl_code").alias("_code"), F.col("n_deduction_ratio").alias("_ratio"))
    )
    pairs = gl.join(ded_map, F.col("v_gl_code") == F.col("_code"), "inner").groupBy(
        "fic_mis_date", "v_lv_code"
    ).agg(
        F.sum(F.coalesce(F.col("n_amount_lcy"), F.lit(0))).alias("_S"),
        F.max("_ratio").alias("_r"),
    )
    listed_codes = (
        mapping.filter(F.col("v_deduction_lob") == listed).select(F.col("v_gl_code").alias("_lcode")).distinct()
    )
    lsum = gl.join(listed_codes, F.col("v_gl_code") == F.col("_lcode"), "left_semi").groupBy(
        "fic_mis_date", "v_lv_code"
    ).agg(F.sum("n_amount_acy").alias("_L"))
    out = income.join(pairs, ["fic_mis_date", "v_lv_code"], "left").join(
        lsum, ["fic_mis_date", "v_lv_code"], "left"
    )
    inc = F.col(income_col)
    s_r = F.round(F.col("_S") * F.col("_r"), 2)
    retail_new = F.coalesce(inc, F.lit(0)) + s_r
    terms_ok = inc.isNotNull() & F.col("_S").isNotNull() & F.col("_r").isNotNull() & F.col("_L").isNotNull()
    commercial_new = F.when(
        terms_ok, inc + F.round(F.col("_S"), 2) - s_r + F.col("_L")
    ).otherwise(F.lit(0))
    is_dec = F.month("fic_mis_date") == 12
    new_income = (
        F.when(is_dec & (F.col("v_lob_code") == retail), retail_new)
        .when(is_dec & (F.col("v_lob_code") == commercial), commercial_new)
        .otherwise(inc)
    )
    return out.withColumn(income_col, money(new_income)).drop("_S", "_r", "_L")


def assign_beta(
    income: DataFrame,
    betas: Mapping[str, float] = BETA_FACTORS,
    lob_col: str = "v_lob_code",
    beta_col: str = "n_beta_factor",
) -> DataFrame:
    """Set the beta factor of year-end income rows from their business line.

    Rows whose financial year ends on their reporting year's 31 December are
    updated: a mapped line takes its factor, an unmapped one NULL. Other rows
    keep their factor.
    """
    spark = income.sparkSession
    table = spark.createDataFrame(
        [(k, float(v)) for k, v in betas.items()], "_lob string, _beta double"
    ).select("_lob", F.col("_beta").cast("decimal(8,4)").alias("_beta"))
    out = income.join(F.broadcast(table), F.col(lob_col) == F.col("_lob"), "left")
    year_end = F.make_date(F.year("fic_mis_date"), F.lit(12), F.lit(31))
    update = F.col("d_financial_year") == year_end
    return out.withColumn(
        beta_col, F.when(is_true(update), F.col("_beta")).otherwise(F.col(beta_col))
    ).drop("_lob", "_beta")


def roll_forward_history(
    income: DataFrame,
    as_of: dt.date,
    source_date: Column | dt.date,
    years: Sequence[int],
) -> DataFrame:
    """The new content of date ``as_of``: prior years' rows re-dated onto it.

    Source rows are those dated ``source_date`` whose financial year is in
    ``years``; they are copied with the reporting date set to ``as_of``.
    Rows already at ``as_of`` for those years are replaced; rows of other
    years (such as the current one) stay.
    """
    fy = F.year("d_financial_year")
    src = income.filter((F.col("fic_mis_date") == source_date) & fy.isin(list(years)))
    copied = src.withColumn("fic_mis_date", F.lit(as_of))
    kept = income.filter((F.col("fic_mis_date") == F.lit(as_of)) & ~is_true(fy.isin(list(years))))
    return kept.unionByName(copied)


def latest_date_in_year(df: DataFrame, year: int, date_col: str = "fic_mis_date"):
    """The latest ``date_col`` in calendar ``year`` (one scalar, or None)."""
    return df.filter(F.year(date_col) == year).agg(F.max(date_col)).first()[0]


def provision_shortfall(
    positions: DataFrame,
    setup: DataFrame,
    head: str,
    flag_value: str = "Y",
) -> DataFrame:
    """Per date, the total provision shortfall of past-due positions, written to one head.

    The past-due flag is compared without trailing blanks, case-sensitively.
    A date with no qualifying row gets NULL. Returns the whole setup table for each date,
    in which every row of ``head`` has the date's total as its balance.
    """
    totals = positions.groupBy("fic_mis_date").agg(
        F.sum(
            F.when(
                (F.rtrim(F.col("f_past_due_flag")) == flag_value)
                & F.col("n_provision_shortfall").isNotNull(),
                F.col("n_provision_shortfall"),
            )
        ).alias("n_balance")
    )
    dated = mapping_grid(totals.withColumnRenamed("n_balance", "_total"), setup)
    balance = F.when(F.col("v_cap_head_cd") == head, F.col("_total")).otherwise(F.col("n_balance"))
    return dated.withColumn("n_balance", money(balance)).drop("_total")


def positions_from_ledger(
    ledger: DataFrame,
    accounts: DataFrame,
    zero_categories: Sequence[str] = ("CONTRA",),
    maturity_days: int = 365,
    id_suffix: str = "GL",
) -> DataFrame:
    """Synthetic position rows from ledger balances and the chart of accounts.

    Every ledger row becomes a position; identical positions collapse. The account id joins
    product, code, entity, branch and ``id_suffix``, where a missing part counts as empty.
    The origin names the code's category:

    * ``GL_<category>`` with the ledger's balance; off-balance codes mature
      ``maturity_days`` after the reporting date;
    * ``GL_ZERO_OVERRIDE`` with balance 0 for codes in ``zero_categories``;
    * ``GL_UNCATEGORISED`` for codes whose chart row has no category;
    * ``GL_UNMAPPED`` for codes missing from the chart.

    A code that the chart lists twice takes its smallest category and business line.
    """
    chart = accounts.groupBy("v_gl_code").agg(
        F.min("v_gl_head_category").alias("_category"), F.min("v_lob_code").alias("v_lob_code"), F.lit(True).alias("_listed")
    )
    category = F.col("_category")
    zero = F.coalesce(category.isin(*zero_categories), F.lit(False))
    origin = (
        F.when(F.col("_listed").isNull(), "GL_UNMAPPED")
        .when(category.isNull(), "GL_UNCATEGORISED")
        .when(zero, "GL_ZERO_OVERRIDE")
        .otherwise(F.concat(F.lit("GL_"), category))
    )
    return ledger.join(chart, "v_gl_code", "left").select(
        "fic_mis_date",
        F.concat_ws("", "v_prod_code", "v_gl_code", "v_lv_code", "v_branch_code", F.lit(id_suffix)).alias("v_account_number"),
        "v_lv_code", "v_gl_code", "v_lob_code", "v_branch_code", "v_ccy_code",
        F.when(zero, F.lit(0).cast("decimal(22,3)")).otherwise(F.col("n_amount_lcy")).alias("n_eop_bal"),
        origin.alias("v_data_origin"),
        F.when(category == "OFF_BALANCE", F.date_add("fic_mis_date", maturity_days)).alias("d_maturity_date"),
    ).distinct()

