"""Declared schemas and readers for the warehouse tables.

Every table is read with an explicit schema, so a drifting file fails loudly
instead of silently changing a type, and Spark never has to infer anything.
Filters and projections written on the returned DataFrame reach the Parquet
scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(22, 3)
AMOUNT = T.DecimalType(30, 11)
RATE = T.DecimalType(8, 4)


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
}


def _type(text: str) -> T.DataType:
    text = text.strip()
    if text in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[text]
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", text)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    match = re.fullmatch(r"array<(.+)>", text)
    if match:
        return T.ArrayType(_type(match.group(1)))
    raise ValueError(f"unsupported column type {text!r}")


def _schema(spec: str) -> T.StructType:
    """Build a StructType from ``name type, name type`` text.

    Parsed in Python so that schemas exist before any session is started.
    """
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_text = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_text), True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "product_positions": _schema(
        "fic_mis_date date, v_account_number string, v_lv_code string, "
        "v_gl_code string, v_lob_code string, v_branch_code string, "
        "v_prod_code string, v_ccy_code string, v_data_origin string, "
        "v_orig_acct_no string, f_exposure_enabled_ind string, "
        "f_past_due_flag string, n_eop_bal decimal(22,3), "
        "n_provision_shortfall decimal(22,3), n_seniority int, "
        "d_maturity_date date, load_ts timestamp"
    ),
    "gl_data": _schema(
        "fic_mis_date date, v_gl_code string, v_lv_code string, "
        "v_branch_code string, v_ccy_code string, v_gaap_code string, "
        "v_prod_code string, f_consolidation_flag string, v_data_origin string, "
        "n_amount_lcy decimal(22,3), n_amount_acy decimal(22,3), d_dwnld_date date"
    ),
    "coa_details": _schema(
        "v_gl_code string, v_parent_gl_code string, v_gl_head_category string, "
        "v_gl_head_desc string, v_lob_code string, v_party_type_code string, "
        "v_exp_prod_code string, f_exposure_enabled_ind string"
    ),
    "capital_ranges": _schema(
        "v_cap_head_cd string, v_cap_head_desc string, v_lv_code string, "
        "v_branch_code string, v_from_gl_code string, v_to_gl_code string, "
        "n_balance decimal(22,3)"
    ),
    "lob_mapping": _schema(
        "v_gl_code string, v_lob_code string, v_deduction_lob string, "
        "n_deduction_ratio decimal(22,3), v_gl_type string, fic_mis_date date"
    ),
    "ops_income": _schema(
        "fic_mis_date date, v_gaap_code string, d_financial_year date, "
        "v_lob_code string, v_lv_code string, v_branch_code string, "
        "v_data_processing_type string, n_annual_gross_income decimal(22,3), "
        "n_beta_factor decimal(8,4), v_ccy_code string, v_run_identifier_code string"
    ),
    "acct_heads": _schema(
        "n_std_acct_head_skey bigint, v_std_acct_head_id string, n_run_skey bigint, "
        "n_mis_date_skey bigint, n_entity_skey bigint, n_cap_comp_group_skey bigint, "
        "n_gaap_skey bigint, n_forecast_date_skey bigint, "
        "n_std_acct_head_amt decimal(30,11)"
    ),
    "run_parameters": _schema(
        "n_run_skey bigint, v_param_name string, v_param_value string"
    ),
    "otc_trades": _schema(
        "n_trade_skey bigint, fic_mis_date date, v_netting_pool_id string, "
        "v_counterparty_code string, v_product_type string, v_ccy_code string, "
        "v_side string, n_notional decimal(22,3), n_mtm decimal(22,3), "
        "d_issue_date date, d_maturity_date date, v_day_count string, "
        "n_coupon_freq_months int, v_rating_grade string, n_cva_weight decimal(8,4), "
        "n_hedge_notional decimal(22,3), n_gamma double, n_vega double, "
        "n_volatility double"
    ),
    "sql_sources": _schema(
        "file_path string, v_schema string, v_module string, v_routine string, "
        "text string, modified_ts timestamp"
    ),
    "batch_tasks": _schema(
        "v_batch string, v_process string, path array<string>, n_position int, "
        "v_routine string, f_active boolean"
    ),
    "run_log": _schema(
        "n_log_id bigint, v_batch_run_id string, v_task_name string, "
        "d_log_ts timestamp, v_severity string, v_message string"
    ),
    "rule_sources": _schema("file_path string, v_schema string, v_routine string, text string"),
    "entity_master": _schema(
        "n_entity_skey bigint, v_entity_code string, v_consl_approach string, "
        "f_regulatory_entity_ind string, n_shareholding_percent decimal(5,4)"
    ),
    "party_holdings": _schema(
        "n_holding_skey bigint, fic_mis_date date, v_party_code string, "
        "n_entity_skey bigint, n_shareholding_percent decimal(5,4)"
    ),
    "explanations": _schema(
        "n_answer_id bigint, v_query_type string, v_question string, v_answer string, "
        "routines array<string>, denials array<string>, hedges array<string>"
    ),
    "events": _schema(
        "event_id bigint, ts timestamp, user_id bigint, event_type string, "
        "value double, props string"
    ),
    "embeddings": _schema("vec_id bigint, embedding array<float>, label int"),
    "documents": _schema(
        "doc_id bigint, text string, lang string, source string, n_chars bigint"
    ),
}

# The scope of a capital-head amount: run, reporting date, entity, GAAP and
# forecast date. Every head formula is evaluated within one scope.
HEAD_SCOPE = [
    "n_run_skey",
    "n_mis_date_skey",
    "n_entity_skey",
    "n_gaap_skey",
    "n_forecast_date_skey",
]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def snapshot_scan(
    df: DataFrame,
    as_of=None,
    run=None,
    date_col: str = "fic_mis_date",
    run_col: str = "n_run_skey",
) -> DataFrame:
    """Rows of one reporting date and, optionally, one run.

    Written as plain equality filters so that Spark prunes date partitions of
    a partitioned table and pushes the predicate into Parquet row groups.
    """
    cond: Column = F.lit(True)
    if as_of is not None:
        cond = cond & (F.col(date_col) == F.lit(as_of))
    if run is not None:
        cond = cond & (F.col(run_col) == F.lit(run))
    return df.filter(cond)
