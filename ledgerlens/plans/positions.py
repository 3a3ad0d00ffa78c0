"""Jobs over account position snapshots (``product_positions``).

Each job is a function of ``(spark, base_dir)`` that reads the tables under
``base_dir`` with their declared schemas and binds the operators. Where a job
can be stated in SQL, the SQL beside it (``*_SQL``) is an independent
statement of the same result over views named after the tables; the tests
compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_quarter_end, is_true, money
from ledgerlens.operators import relational as R
from ledgerlens.operators import tables as T
from ledgerlens.operators import trace as V
from ledgerlens.session import checkpoint_root, new_work_dir
from ledgerlens.sources.warehouse import SCHEMAS, read_table, snapshot_scan

# ---------------------------------------------------------------------------
# The origin catalog used by the position jobs: origins loaded by routines,
# origins loaded by feeds, blocked ledger codes and zero overrides
# (code, branch; a NULL branch means any branch).
# ---------------------------------------------------------------------------
ROUTINE_ORIGINS = ["GL_ADJ_PLSQL"]
FEED_ORIGINS = ["CORE_LOANS", "CARDS_SYS", "TRSRY_FEED", "MANUAL_UPLOAD", "LEASE_SYS"]
BLOCKED_CODES = ["190000001"]
SUSPENSE_CODE = "190000001"
SUSPENSE_BRANCH = "BR00000"

# The eight business lines of the operational-risk standardised approach.
BUSINESS_LINES = ["CFN", "TRS", "PAS", "CMB", "AGS", "RTB", "ASM", "RBK"]


def _positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_positions")


def _catalog(spark: SparkSession, overrides: list[tuple[str, str | None]]):
    origins = V.origin_catalog_frame(spark, ROUTINE_ORIGINS, FEED_ORIGINS)
    blocks = spark.createDataFrame([(c,) for c in BLOCKED_CODES], "gl_code string")
    ovr = spark.createDataFrame(overrides, "gl_code string, branch string")
    return origins, blocks, ovr


# ---------------------------------------------------------------------------
# Origin classification
# ---------------------------------------------------------------------------


def origin_route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where did each quarter's balances come from, and how much is blocked?

    Classifies every quarter-end position row by origin against the catalog
    and totals rows and balances by date, route, blocked and enabled flag.
    """
    pos = _positions(spark, base_dir).filter(is_quarter_end("fic_mis_date"))
    cls = V.classify_origin_lists(
        pos.select("fic_mis_date", "v_data_origin", "v_gl_code", "v_branch_code",
                   "f_exposure_enabled_ind", "n_eop_bal"),
        ROUTINE_ORIGINS, FEED_ORIGINS, BLOCKED_CODES, [],
    )
    return cls.groupBy("fic_mis_date", "route", "blocked", "enabled").agg(
        F.count(F.lit(1)).alias("n_rows"),
        money(F.sum("n_eop_bal")).alias("total_balance"),
    )


ORIGIN_ROUTE_SUMMARY_SQL = """
WITH q AS (
  SELECT *, trim(v_data_origin) AS o FROM product_positions
  WHERE fic_mis_date = last_day(fic_mis_date) AND month(fic_mis_date) % 3 = 0
)
SELECT fic_mis_date,
       CASE WHEN o = 'GL_ADJ_PLSQL' THEN 'graph_trace'
            WHEN o IN ('CORE_LOANS','CARDS_SYS','TRSRY_FEED','MANUAL_UPLOAD','LEASE_SYS') THEN 'etl_explain'
            ELSE 'unknown_origin_diagnose' END AS route,
       coalesce(upper(rtrim(v_gl_code)) = '190000001', false) AS blocked,
       coalesce(upper(trim(f_exposure_enabled_ind)) IN ('Y','YES','1','TRUE'), false) AS enabled,
       count(*) AS n_rows,
       CAST(sum(n_eop_bal) AS DECIMAL(38,3)) AS total_balance
FROM q GROUP BY ALL
"""


def classify_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origin type, tracing route and block / zero-override / enabled flags per row."""
    pos = _positions(spark, base_dir)
    cls = V.classify_origin_lists(
        pos, ROUTINE_ORIGINS, FEED_ORIGINS, BLOCKED_CODES, [(SUSPENSE_CODE, SUSPENSE_BRANCH)]
    )
    return cls.select(
        "fic_mis_date", "v_account_number", "v_lv_code", "origin_type", "route",
        "blocked", "forced_zero", "enabled",
    )


CLASSIFY_ORIGIN_SQL = """
SELECT fic_mis_date, v_account_number, v_lv_code,
       CASE WHEN trim(v_data_origin) = 'GL_ADJ_PLSQL' THEN 'PLSQL'
            WHEN trim(v_data_origin) IN ('CORE_LOANS','CARDS_SYS','TRSRY_FEED','MANUAL_UPLOAD','LEASE_SYS') THEN 'ETL'
            ELSE 'UNKNOWN' END AS origin_type,
       CASE WHEN trim(v_data_origin) = 'GL_ADJ_PLSQL' THEN 'graph_trace'
            WHEN trim(v_data_origin) IN ('CORE_LOANS','CARDS_SYS','TRSRY_FEED','MANUAL_UPLOAD','LEASE_SYS') THEN 'etl_explain'
            ELSE 'unknown_origin_diagnose' END AS route,
       coalesce(upper(rtrim(v_gl_code)) = '190000001', false) AS blocked,
       coalesce(v_gl_code = '190000001' AND v_branch_code = 'BR00000', false) AS forced_zero,
       coalesce(upper(trim(f_exposure_enabled_ind)) IN ('Y','YES','1','TRUE'), false) AS enabled
FROM product_positions
"""


def row_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per position: non-empty facts, columns the decision rules change, untouched amounts, fix path."""
    pos = _positions(spark, base_dir)
    cls = V.classify_origin_lists(
        pos, ROUTINE_ORIGINS, FEED_ORIGINS, BLOCKED_CODES, [(SUSPENSE_CODE, SUSPENSE_BRANCH)]
    )
    after = R.rule_expressions(position_rules())
    ev = V.row_evidence(
        cls,
        after,
        fact_cols=["v_gl_code", "v_lob_code", "v_branch_code", "v_prod_code", "v_ccy_code",
                   "v_data_origin", "v_orig_acct_no", "f_exposure_enabled_ind"],
        amount_cols=["n_eop_bal", "n_provision_shortfall"],
    )
    return ev.select(
        "fic_mis_date", "v_account_number", "v_lv_code", "route", "facts",
        "changed_columns", "untouched_amounts", "fix_path",
    )


# ---------------------------------------------------------------------------
# Filters and aggregates
# ---------------------------------------------------------------------------


def filter_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows matching the equality filters of one question; empty filters are ignored."""
    filters = {
        "fic_mis_date": dt.date(2024, 3, 31),
        "v_lv_code": "LE02",
        "v_gl_code": "",
        "v_account_number": None,
        "v_lob_code": "RTB",
        "v_branch_code": None,
    }
    return R.filter_rows(
        _positions(spark, base_dir),
        filters,
        ["fic_mis_date", "v_account_number", "v_lv_code", "v_gl_code", "v_lob_code", "n_eop_bal"],
    )


FILTER_POSITIONS_SQL = """
SELECT fic_mis_date, v_account_number, v_lv_code, v_gl_code, v_lob_code, n_eop_bal
FROM product_positions
WHERE fic_mis_date = DATE '2024-03-31' AND v_lv_code = 'LE02' AND v_lob_code = 'RTB'
"""


def padded_flag_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions per date by enabled flag, comparing the padded flag without trailing blanks."""
    flag = F.rtrim(F.col("f_exposure_enabled_ind"))
    return _positions(spark, base_dir).groupBy("fic_mis_date").agg(
        F.count(F.when(flag == "Y", 1)).alias("n_enabled"),
        F.count(F.when(flag != "Y", 1)).alias("n_not_enabled"),
        F.count(F.when(flag.isNull(), 1)).alias("n_null"),
    )


PADDED_FLAG_COUNT_SQL = """
SELECT fic_mis_date,
       count(*) FILTER (WHERE rtrim(f_exposure_enabled_ind) = 'Y') AS n_enabled,
       count(*) FILTER (WHERE rtrim(f_exposure_enabled_ind) <> 'Y') AS n_not_enabled,
       count(*) FILTER (WHERE f_exposure_enabled_ind IS NULL) AS n_null
FROM product_positions GROUP BY fic_mis_date
"""


def grouped_balance_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, sum, average, minimum and maximum balance per date and entity."""
    agg = R.aggregate(
        _positions(spark, base_dir),
        ["fic_mis_date", "v_lv_code"],
        {
            "total": money(F.sum("n_eop_bal")),
            "avg_bal": F.avg("n_eop_bal").cast("double"),
            "min_bal": F.min("n_eop_bal"),
            "max_bal": F.max("n_eop_bal"),
        },
    )
    return agg.select("fic_mis_date", "v_lv_code", "n_rows", "total", "avg_bal", "min_bal", "max_bal")


GROUPED_BALANCE_TOTALS_SQL = """
SELECT fic_mis_date, v_lv_code, count(*) AS n_rows,
       CAST(sum(n_eop_bal) AS DECIMAL(38,3)) AS total,
       avg(CAST(n_eop_bal AS DOUBLE)) AS avg_bal,
       min(n_eop_bal) AS min_bal, max(n_eop_bal) AS max_bal
FROM product_positions GROUP BY fic_mis_date, v_lv_code
"""


def distinct_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct accounts per date and entity."""
    return R.distinct_count(
        _positions(spark, base_dir), ["fic_mis_date", "v_lv_code"], "v_account_number", "n_accounts"
    )


DISTINCT_ACCOUNTS_SQL = """
SELECT fic_mis_date, v_lv_code, count(DISTINCT v_account_number) AS n_accounts
FROM product_positions GROUP BY fic_mis_date, v_lv_code
"""


def approx_distinct_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct accounts per date and ledger code (sketches of 2^14 registers, under 1% error)."""
    return _positions(spark, base_dir).groupBy("fic_mis_date", "v_gl_code").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("v_account_number", 14)), F.lit(0)).cast("bigint").alias("n_accounts")
    )


def balance_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 99th percentile balance per date and entity.

    ``percentile_approx`` returns an input value; with accuracy 10,000 its
    rank error is at most 0.01% of the group's rows.
    """
    q = F.percentile_approx("n_eop_bal", [0.5, 0.99], 10_000)
    return (
        _positions(spark, base_dir)
        .groupBy("fic_mis_date", "v_lv_code")
        .agg(q.alias("_q"))
        .select(
            "fic_mis_date", "v_lv_code",
            F.col("_q")[0].cast("decimal(22,3)").alias("p50"),
            F.col("_q")[1].cast("decimal(22,3)").alias("p99"),
        )
    )


def balance_band_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance band of each position: (-inf, 0], (0, 10k], (10k, 1m], (1m, +inf)."""
    bands = [(None, 0, "B1"), (0, 10_000, "B2"), (10_000, 1_000_000, "B3"), (1_000_000, None, "B4")]
    pos = _positions(spark, base_dir).select("fic_mis_date", "v_account_number", "n_eop_bal")
    return R.band_assign(pos, bands, "n_eop_bal", closed="right")


BALANCE_BAND_ASSIGN_SQL = """
SELECT fic_mis_date, v_account_number, n_eop_bal,
       CASE WHEN n_eop_bal IS NULL THEN NULL
            WHEN n_eop_bal <= 0 THEN 'B1'
            WHEN n_eop_bal <= 10000 THEN 'B2'
            WHEN n_eop_bal <= 1000000 THEN 'B3'
            ELSE 'B4' END AS band
FROM product_positions
"""


def cumulative_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running balance share by descending seniority within each date and entity."""
    out = R.cumulative_share(
        _positions(spark, base_dir), ["fic_mis_date", "v_lv_code"], "n_seniority", "n_eop_bal"
    )
    return out.select("fic_mis_date", "v_lv_code", "n_seniority", "share")


CUMULATIVE_SHARE_SQL = """
WITH g AS (
  SELECT fic_mis_date, v_lv_code, n_seniority, sum(n_eop_bal) AS amt
  FROM product_positions GROUP BY ALL
), t AS (
  SELECT fic_mis_date, v_lv_code, sum(amt) AS tot FROM g GROUP BY ALL
)
SELECT g.fic_mis_date, g.v_lv_code, g.n_seniority,
       CASE WHEN t.tot = 0 THEN 0.0 ELSE CAST((
         SELECT sum(h.amt) FROM g h
         WHERE h.fic_mis_date = g.fic_mis_date AND h.v_lv_code = g.v_lv_code
           AND h.n_seniority >= g.n_seniority
       ) AS DOUBLE) / CAST(t.tot AS DOUBLE) END AS share
FROM g JOIN t USING (fic_mis_date, v_lv_code)
"""


def guarded_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """List requests per date and entity with size guards.

    Above 10,000 matches a request is refused; above 100 it needs ``force``
    (given for entity LE02); an accepted request returns its first 100 rows by
    account, load time and balance. Refused requests return one marker row.
    """
    pos = _positions(spark, base_dir)
    requests = pos.groupBy("fic_mis_date", "v_lv_code").agg(
        F.count(F.lit(1)).alias("matches")
    ).withColumn("force", F.col("v_lv_code") == "LE02")
    status = (
        F.when(F.col("matches") > 10_000, F.lit("refused"))
        .when((F.col("matches") > 100) & ~F.col("force"), F.lit("needs_force"))
        .otherwise(F.lit("ok"))
    )
    requests = requests.withColumn("status", status)
    ok = requests.filter(F.col("status") == "ok")
    listed = pos.join(ok, ["fic_mis_date", "v_lv_code"], "inner")
    w = Window.partitionBy("fic_mis_date", "v_lv_code").orderBy(
        F.col("v_account_number").asc_nulls_last(),
        F.col("load_ts").asc_nulls_last(),
        F.col("n_eop_bal").asc_nulls_last(),
    )
    returned = listed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 100)
    cols = ["fic_mis_date", "v_lv_code", "status", "matches", "v_account_number", "n_eop_bal"]
    markers = requests.filter(F.col("status") != "ok").select(
        "fic_mis_date", "v_lv_code", "status", "matches",
        F.lit(None).cast("string").alias("v_account_number"),
        F.lit(None).cast("decimal(22,3)").alias("n_eop_bal"),
    )
    return returned.select(*cols).unionByName(markers)


GUARDED_LIST_SQL = """
WITH r AS (
  SELECT fic_mis_date, v_lv_code, count(*) AS matches,
         CASE WHEN count(*) > 10000 THEN 'refused'
              WHEN count(*) > 100 AND v_lv_code <> 'LE02' THEN 'needs_force'
              ELSE 'ok' END AS status
  FROM product_positions GROUP BY fic_mis_date, v_lv_code
), l AS (
  SELECT p.fic_mis_date, p.v_lv_code, r.status, r.matches, p.v_account_number, p.n_eop_bal,
         row_number() OVER (PARTITION BY p.fic_mis_date, p.v_lv_code
                            ORDER BY p.v_account_number, p.load_ts, p.n_eop_bal) AS rn
  FROM product_positions p JOIN r USING (fic_mis_date, v_lv_code) WHERE r.status = 'ok'
)
SELECT fic_mis_date, v_lv_code, status, matches, v_account_number, n_eop_bal FROM l WHERE rn <= 100
UNION ALL
SELECT fic_mis_date, v_lv_code, status, matches, NULL, NULL FROM r WHERE status <> 'ok'
"""


def snapshot_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance of each account at 2024-03-31 and 2024-12-31 side by side."""
    out = R.snapshot_compare(
        _positions(spark, base_dir),
        ["v_account_number", "v_lv_code"],
        "n_eop_bal",
        dt.date(2024, 3, 31),
        dt.date(2024, 12, 31),
    )
    return out.select(
        "v_account_number", "v_lv_code",
        money(F.col("start_val")).alias("start_bal"),
        money(F.col("end_val")).alias("end_bal"),
        money(F.col("delta")).alias("delta"),
    )


SNAPSHOT_COMPARE_SQL = """
SELECT v_account_number, v_lv_code,
       CAST(sum(n_eop_bal) FILTER (WHERE fic_mis_date = DATE '2024-03-31') AS DECIMAL(38,3)) AS start_bal,
       CAST(sum(n_eop_bal) FILTER (WHERE fic_mis_date = DATE '2024-12-31') AS DECIMAL(38,3)) AS end_bal,
       CAST(sum(n_eop_bal) FILTER (WHERE fic_mis_date = DATE '2024-12-31')
          - sum(n_eop_bal) FILTER (WHERE fic_mis_date = DATE '2024-03-31') AS DECIMAL(38,3)) AS delta
FROM product_positions
WHERE fic_mis_date IN (DATE '2024-03-31', DATE '2024-12-31')
GROUP BY v_account_number, v_lv_code
"""


def zero_result_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag business-line totals that are 0 or NULL on a date that has rows."""
    pos = _positions(spark, base_dir)
    probes = pos.select("fic_mis_date").distinct().withColumn(
        "v_lob_code", F.explode(F.array(*[F.lit(c) for c in BUSINESS_LINES]))
    )
    out = R.zero_result_audit(pos, probes, "fic_mis_date", "v_lob_code", "n_eop_bal")
    return out.select(
        "fic_mis_date", "v_lob_code", money(F.col("total")).alias("total"), "date_rows", "suspicious"
    )


ZERO_RESULT_AUDIT_SQL = """
WITH d AS (SELECT fic_mis_date, count(*) AS date_rows FROM product_positions GROUP BY 1),
     l AS (SELECT unnest(['CFN','TRS','PAS','CMB','AGS','RTB','ASM','RBK']) AS v_lob_code),
     s AS (SELECT fic_mis_date, v_lob_code, sum(n_eop_bal) AS total FROM product_positions GROUP BY 1, 2)
SELECT d.fic_mis_date, l.v_lob_code, CAST(s.total AS DECIMAL(38,3)) AS total, d.date_rows,
       d.date_rows > 0 AND (s.total IS NULL OR s.total = 0) AS suspicious
FROM d CROSS JOIN l LEFT JOIN s ON s.fic_mis_date = d.fic_mis_date AND s.v_lob_code = l.v_lob_code
"""


def explain_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts present at 2024-09-30 but missing at 2024-12-31, with the blocks that apply."""
    pos = _positions(spark, base_dir)
    prior, current = dt.date(2024, 9, 30), dt.date(2024, 12, 31)
    requests = (
        snapshot_scan(pos, prior)
        .groupBy("v_account_number", "v_lv_code")
        .agg(F.min("v_gl_code").alias("v_gl_code"))
    )
    now = snapshot_scan(pos, current)
    _, blocks, overrides = _catalog(spark, [])
    out = V.explain_missing(requests, now, ["v_account_number", "v_lv_code"], blocks, overrides)
    return out.select("v_account_number", "v_lv_code", "v_gl_code", "blocked", "overridden")


EXPLAIN_MISSING_SQL = """
WITH r AS (
  SELECT v_account_number, v_lv_code, min(v_gl_code) AS v_gl_code
  FROM product_positions WHERE fic_mis_date = DATE '2024-09-30' GROUP BY 1, 2
)
SELECT v_account_number, v_lv_code, v_gl_code,
       coalesce(v_gl_code = '190000001', false) AS blocked, false AS overridden
FROM r WHERE NOT EXISTS (
  SELECT 1 FROM product_positions p WHERE p.fic_mis_date = DATE '2024-12-31'
    AND p.v_account_number = r.v_account_number AND p.v_lv_code = r.v_lv_code)
"""


# ---------------------------------------------------------------------------
# Updates, overrides and rules
# ---------------------------------------------------------------------------


def conditional_update_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block suspense rows, unblock listed products, then suffix adjustment accounts once."""
    flag = F.col("f_exposure_enabled_ind")
    out = R.conditional_update(
        _positions(spark, base_dir),
        [
            (F.col("v_gl_code").like("1900%"), {"f_exposure_enabled_ind": F.lit("N")}),
            (
                F.col("v_prod_code").isin("LEASE", "BOND") & (F.rtrim(flag) == "N"),
                {"f_exposure_enabled_ind": F.lit("Y")},
            ),
            (
                ~F.col("v_account_number").like("%-ADJ")
                & (F.col("v_data_origin") == "GL_ADJ_PLSQL"),
                {"v_account_number": F.concat(F.col("v_account_number"), F.lit("-ADJ"))},
            ),
        ],
    )
    return out.select("fic_mis_date", "v_account_number", "v_lv_code", "f_exposure_enabled_ind")


CONDITIONAL_UPDATE_FLAGS_SQL = """
WITH s1 AS (
  SELECT fic_mis_date, v_account_number, v_lv_code, v_prod_code, v_data_origin,
         CASE WHEN v_gl_code LIKE '1900%' THEN 'N' ELSE f_exposure_enabled_ind END AS f
  FROM product_positions
), s2 AS (
  SELECT *, CASE WHEN v_prod_code IN ('LEASE','BOND') AND rtrim(f) = 'N' THEN 'Y' ELSE f END AS f2 FROM s1
)
SELECT fic_mis_date,
       CASE WHEN v_account_number NOT LIKE '%-ADJ' AND v_data_origin = 'GL_ADJ_PLSQL'
            THEN v_account_number || '-ADJ' ELSE v_account_number END AS v_account_number,
       v_lv_code, f2 AS f_exposure_enabled_ind
FROM s2
"""


def override_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero the balance of suspense-code rows and of contra codes at the head-office branch."""
    pos = _positions(spark, base_dir)
    coa = read_table(spark, base_dir, "coa_details")
    pairs = (
        coa.filter(F.col("v_gl_head_category") == "CONTRA")
        .select(F.col("v_gl_code").alias("gl_code"), F.lit(SUSPENSE_BRANCH).alias("branch"))
    )
    single = spark.createDataFrame([(SUSPENSE_CODE, None)], "gl_code string, branch string")
    out = R.override_values(
        pos, single.unionByName(pairs), "v_gl_code", "v_branch_code",
        {"n_eop_bal": F.lit(0).cast("decimal(22,3)")},
    )
    return out.select("fic_mis_date", "v_account_number", "v_gl_code", "v_branch_code", "n_eop_bal")


OVERRIDE_VALUES_SQL = """
SELECT fic_mis_date, v_account_number, v_gl_code, v_branch_code,
       CASE WHEN v_gl_code = '190000001'
              OR (v_branch_code = 'BR00000' AND v_gl_code IN (
                    SELECT v_gl_code FROM coa_details WHERE v_gl_head_category = 'CONTRA'))
            THEN CAST(0 AS DECIMAL(22,3)) ELSE n_eop_bal END AS n_eop_bal
FROM product_positions
"""


def position_rules():
    """The position decision table, in priority order.

    Suspense-code rows are re-tagged and disabled; negative balances are
    disabled; senior leases are enabled.
    """
    return [
        (
            F.col("v_gl_code") == SUSPENSE_CODE,
            {"v_data_origin": F.lit("SUSPENSE"), "f_exposure_enabled_ind": F.lit("N")},
        ),
        (F.col("n_eop_bal") < 0, {"f_exposure_enabled_ind": F.lit("N")}),
        (
            (F.col("v_prod_code") == "LEASE") & (F.col("n_seniority") <= 2),
            {"f_exposure_enabled_ind": F.lit("Y")},
        ),
    ]


def rule_table_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision table on positions; all rules see the pre-update row."""
    out = R.apply_rules(_positions(spark, base_dir), position_rules())
    return out.select(
        "fic_mis_date", "v_account_number", "v_lv_code", "v_data_origin", "f_exposure_enabled_ind"
    )


RULE_TABLE_APPLY_SQL = """
SELECT fic_mis_date, v_account_number, v_lv_code,
       CASE WHEN v_gl_code = '190000001' THEN 'SUSPENSE' ELSE v_data_origin END AS v_data_origin,
       CASE WHEN v_gl_code = '190000001' THEN 'N'
            WHEN n_eop_bal < 0 THEN 'N'
            WHEN v_prod_code = 'LEASE' AND n_seniority <= 2 THEN 'Y'
            ELSE f_exposure_enabled_ind END AS f_exposure_enabled_ind
FROM product_positions
"""


def purge_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove manual uploads, zero balances and line-less ledger positions; NULL keeps a row."""
    pos = _positions(spark, base_dir)
    predicates = [
        F.col("v_data_origin") == "MANUAL_UPLOAD",
        F.col("n_eop_bal") == 0,
        (F.col("v_prod_code") == "GLPOS") & F.col("v_lob_code").isNull(),
    ]
    remove = F.lit(False)
    for p in predicates:
        remove = remove | is_true(p)
    return pos.filter(~remove).select(
        "fic_mis_date", "v_account_number", "v_lv_code", "v_data_origin", "v_prod_code", "n_eop_bal"
    )


PURGE_ROWS_SQL = """
SELECT fic_mis_date, v_account_number, v_lv_code, v_data_origin, v_prod_code, n_eop_bal
FROM product_positions
WHERE NOT (coalesce(v_data_origin = 'MANUAL_UPLOAD', false)
        OR coalesce(n_eop_bal = 0, false)
        OR coalesce(v_prod_code = 'GLPOS' AND v_lob_code IS NULL, false))
"""


# ---------------------------------------------------------------------------
# Joins to the chart of accounts
# ---------------------------------------------------------------------------


def star_enrich_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions with their chart-of-accounts category; NULL or unknown codes map to MISSING."""
    coa = read_table(spark, base_dir, "coa_details")
    w = Window.partitionBy("v_gl_code").orderBy(
        F.col("v_gl_head_category").asc_nulls_last(), F.col("v_gl_head_desc").asc_nulls_last()
    )
    chart = (
        coa.filter(F.col("v_gl_code").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
    )
    out = R.star_enrich(
        _positions(spark, base_dir), chart, "v_gl_code", "v_gl_code",
        {"v_gl_head_category": "v_gl_head_category"},
        missing={"v_gl_head_category": "MISSING"},
    )
    return out.select("fic_mis_date", "v_account_number", "v_gl_code", "v_gl_head_category", "n_eop_bal")


STAR_ENRICH_POSITIONS_SQL = """
WITH c AS (
  SELECT v_gl_code, v_gl_head_category FROM (
    SELECT *, row_number() OVER (PARTITION BY v_gl_code
              ORDER BY v_gl_head_category NULLS LAST, v_gl_head_desc NULLS LAST) AS rn
    FROM coa_details WHERE v_gl_code IS NOT NULL) WHERE rn = 1
)
SELECT p.fic_mis_date, p.v_account_number, p.v_gl_code,
       CASE WHEN c.v_gl_code IS NULL THEN 'MISSING' ELSE c.v_gl_head_category END AS v_gl_head_category,
       p.n_eop_bal
FROM product_positions p LEFT JOIN c ON p.v_gl_code = c.v_gl_code
"""


def semi_anti_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each position's code is in the chart: EXISTS, NOT EXISTS and NULL-aware NOT IN."""
    coa = read_table(spark, base_dir, "coa_details")
    out = R.membership_flags(_positions(spark, base_dir), coa, "v_gl_code", "v_gl_code")
    return out.select(
        "fic_mis_date", "v_account_number", "v_gl_code",
        F.col("in_other").alias("in_chart"), "not_exists", "not_in",
    )


SEMI_ANTI_CHECKS_SQL = """
SELECT fic_mis_date, v_account_number, v_gl_code,
       EXISTS (SELECT 1 FROM coa_details c WHERE c.v_gl_code = p.v_gl_code) AS in_chart,
       NOT EXISTS (SELECT 1 FROM coa_details c WHERE c.v_gl_code = p.v_gl_code) AS not_exists,
       p.v_gl_code NOT IN (SELECT v_gl_code FROM coa_details) AS not_in
FROM product_positions p
"""


def lookup_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business line from the chart of accounts, else the position's own line."""
    coa = read_table(spark, base_dir, "coa_details")
    lookup = coa.groupBy("v_gl_code").agg(F.min("v_lob_code").alias("_lob")).filter(
        F.col("_lob").isNotNull()
    )
    out = R.lookup_with_fallback(
        _positions(spark, base_dir), lookup, "v_gl_code", "v_gl_code", "v_lob_code", "_lob"
    )
    return out.select("fic_mis_date", "v_account_number", "v_gl_code", "v_lob_code")


LOOKUP_WITH_FALLBACK_SQL = """
WITH l AS (SELECT v_gl_code, min(v_lob_code) AS lob FROM coa_details GROUP BY 1)
SELECT p.fic_mis_date, p.v_account_number, p.v_gl_code, coalesce(l.lob, p.v_lob_code) AS v_lob_code
FROM product_positions p LEFT JOIN l ON p.v_gl_code = l.v_gl_code
"""


def inherit_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjustment rows copy product, line and branch from their original account's row."""
    out = R.inherit_attributes(
        _positions(spark, base_dir),
        scope=["fic_mis_date", "v_lv_code"],
        key="v_account_number",
        parent_key="v_orig_acct_no",
        columns=["v_prod_code", "v_lob_code", "v_branch_code"],
        order=["load_ts", "n_eop_bal"],
    )
    return out.select(
        "fic_mis_date", "v_account_number", "v_lv_code", "v_prod_code", "v_lob_code", "v_branch_code"
    )


INHERIT_ATTRIBUTES_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT fic_mis_date, v_lv_code, v_account_number, v_prod_code AS p, v_lob_code AS l,
           v_branch_code AS b,
           row_number() OVER (PARTITION BY fic_mis_date, v_lv_code, v_account_number
             ORDER BY load_ts, n_eop_bal, v_prod_code NULLS LAST, v_lob_code NULLS LAST,
                      v_branch_code NULLS LAST) AS rn
    FROM product_positions) WHERE rn = 1
)
SELECT r.fic_mis_date, r.v_account_number, r.v_lv_code,
       CASE WHEN d.v_account_number IS NOT NULL THEN d.p ELSE r.v_prod_code END AS v_prod_code,
       CASE WHEN d.v_account_number IS NOT NULL THEN d.l ELSE r.v_lob_code END AS v_lob_code,
       CASE WHEN d.v_account_number IS NOT NULL THEN d.b ELSE r.v_branch_code END AS v_branch_code
FROM product_positions r
LEFT JOIN d ON r.v_orig_acct_no IS NOT NULL AND d.fic_mis_date = r.fic_mis_date
           AND d.v_lv_code = r.v_lv_code AND d.v_account_number = r.v_orig_acct_no
"""


# ---------------------------------------------------------------------------
# Exposures and heads
# ---------------------------------------------------------------------------


def build_exposures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loans, cards, bills and leases as exposures: rate x balance, floored per product.

    Cards, bills and loans are floored at 0, except loans of seniority 1 or 2;
    leases are not floored. The reporting and position currencies are equal,
    so the rate is 1.
    """
    from ledgerlens.operators.capital import build_exposures as build

    pos = _positions(spark, base_dir)
    out = build(pos, rate=F.lit(1))
    return out.select("fic_mis_date", "v_account_number", "v_prod_code", "amount")


BUILD_EXPOSURES_SQL = """
SELECT fic_mis_date, v_account_number, v_prod_code,
       CAST(CASE WHEN v_prod_code IN ('CARD','BILL')
                   OR (v_prod_code = 'LOAN' AND NOT coalesce(n_seniority IN (1, 2), false))
                 THEN greatest(n_eop_bal, 0) ELSE n_eop_bal END AS DECIMAL(22,3)) AS amount
FROM product_positions WHERE v_prod_code IN ('LOAN','CARD','BILL','LEASE')
"""


def head_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asset, liability and off-balance heads per date and entity, above 1,000 in size."""
    pos = _positions(spark, base_dir)
    coa = read_table(spark, base_dir, "coa_details")
    cats = coa.groupBy("v_gl_code").agg(F.min("v_gl_head_category").alias("_cat"))
    rows = pos.join(cats, "v_gl_code", "inner")
    out = R.head_rollup(
        rows,
        ["fic_mis_date", "v_lv_code"],
        "n_eop_bal",
        {
            "HEAD_ASSET": F.col("_cat") == "ASSET",
            "HEAD_LIAB": F.col("_cat") == "LIABILITY",
            "HEAD_OFF": F.col("_cat") == "OFF_BALANCE",
        },
        having=F.col("amount").isNotNull() & (F.abs(F.col("amount")) > 1000),
    )
    return out.select("fic_mis_date", "v_lv_code", "head", money(F.col("amount")).alias("amount"))


HEAD_ROLLUP_SQL = """
WITH c AS (SELECT v_gl_code, min(v_gl_head_category) AS cat FROM coa_details GROUP BY 1),
s AS (
  SELECT p.fic_mis_date, p.v_lv_code,
         sum(CASE WHEN c.cat = 'ASSET' THEN n_eop_bal END) AS a,
         sum(CASE WHEN c.cat = 'LIABILITY' THEN n_eop_bal END) AS l,
         sum(CASE WHEN c.cat = 'OFF_BALANCE' THEN n_eop_bal END) AS o
  FROM product_positions p JOIN c ON p.v_gl_code = c.v_gl_code GROUP BY 1, 2
), u AS (
  SELECT fic_mis_date, v_lv_code, 'HEAD_ASSET' AS head, a AS amount FROM s
  UNION ALL SELECT fic_mis_date, v_lv_code, 'HEAD_LIAB', l FROM s
  UNION ALL SELECT fic_mis_date, v_lv_code, 'HEAD_OFF', o FROM s
)
SELECT fic_mis_date, v_lv_code, head, CAST(amount AS DECIMAL(38,3)) AS amount
FROM u WHERE amount IS NOT NULL AND abs(amount) > 1000
"""


def merge_insert_missing_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart of accounts with a row added for every ledger code seen in positions
    but missing from the chart (category ``UNMAPPED``), appended to the chart table."""
    coa = read_table(spark, base_dir, "coa_details")
    codes = _positions(spark, base_dir).select("v_gl_code").filter(F.col("v_gl_code").isNotNull())
    new = T.merge_insert_missing(coa, codes, [("v_gl_code", "v_gl_code")])
    rows = new.select(
        "v_gl_code",
        *[
            (F.lit("UNMAPPED") if f.name == "v_gl_head_category" else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS["coa_details"].fields
            if f.name != "v_gl_code"
        ],
    )
    path = new_work_dir(spark, "chart_of_accounts")
    coa.write.mode("overwrite").parquet(path)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(SCHEMAS["coa_details"]).parquet(path).select(
        "v_gl_code", "v_gl_head_category", "v_lob_code"
    )


MERGE_INSERT_MISSING_ACCOUNTS_SQL = """
SELECT v_gl_code, v_gl_head_category, v_lob_code FROM coa_details
UNION ALL
SELECT DISTINCT p.v_gl_code, 'UNMAPPED', NULL FROM product_positions p
WHERE p.v_gl_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM coa_details c WHERE c.v_gl_code = p.v_gl_code)
"""


def split_sub_exposures(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per exposure and mitigant, plus an uncovered row per exposure.

    Exposures are position rows of their own account; their mitigants are
    the adjustment rows pointing at them (``v_orig_acct_no``) on the same date
    and entity. Mitigants cover the exposure's positive balance in account
    order; what is left is an uncovered row keyed by the negated account.
    """
    # A restated account counts once, with its latest balance.
    pos = _positions(spark, base_dir).groupBy(
        "fic_mis_date", "v_lv_code", "v_account_number", "v_orig_acct_no"
    ).agg(F.max_by("n_eop_bal", F.struct("load_ts", "n_eop_bal")).alias("n_eop_bal"))
    exposures = pos.filter(F.col("v_orig_acct_no").isNull()).select(
        "fic_mis_date", "v_lv_code", "v_account_number", F.col("n_eop_bal").alias("n_exposure")
    )
    mitigants = pos.filter(F.col("v_orig_acct_no").isNotNull()).select(
        "fic_mis_date", "v_lv_code", F.col("v_orig_acct_no").alias("v_account_number"),
        F.col("v_account_number").alias("v_mitigant_account"), F.abs("n_eop_bal").alias("_m"),
    )
    return R.split_sub_exposures(
        exposures, mitigants, ["fic_mis_date", "v_lv_code", "v_account_number"],
        "n_exposure", "_m", "v_mitigant_account",
    )


def mined_origin_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarter-end balances by route and flags, classified with the origin
    catalog mined from the routine sources instead of a configured one.

    Routine origins, blocked codes and zero overrides come from
    ``lineage.origin_catalog_mining``; a mined routine origin has a known
    statement, so its rows route to the graph trace.
    """
    from ledgerlens.plans import lineage

    checkpoint_root(spark)
    mined = lineage.origin_catalog_mining(spark, base_dir).checkpoint()
    origins = mined.filter(F.col("kind").isin("routine_origin", "feed_origin")).select(
        F.col("value").alias("origin"),
        F.when(F.col("kind") == "routine_origin", F.lit(V.PLSQL)).otherwise(F.lit(V.ETL)).alias("category"),
        F.when(F.col("kind") == "routine_origin", F.lit(True)).alias("has_statement"),
    ).distinct()
    blocks = mined.filter(F.col("kind") == "blocked_code").select(F.col("value").alias("gl_code")).distinct()
    overrides = mined.filter(F.col("kind") == "zero_override").select(
        F.col("value").alias("gl_code"), F.lit(None).cast("string").alias("branch")
    ).distinct()
    pos = _positions(spark, base_dir).filter(is_quarter_end("fic_mis_date"))
    cls = V.classify_origin(pos, origins, blocks, overrides)
    return cls.groupBy("fic_mis_date", "route", "blocked", "forced_zero", "enabled").agg(
        F.count(F.lit(1)).alias("n_rows"),
        money(F.sum("n_eop_bal")).alias("total_balance"),
    )


def position_value_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value of every account snapshot at each loading stage.

    Stage 1: the raw feed rows of the (date, account, entity) key, summed
    (restated and repeated rows all count). Stage 2: the latest version (by
    load time, then larger balance), as the snapshot load keeps it. Stage 3:
    that balance after the zero override of suspense rows on the suspense
    branch. A restated account shows a stage-1 value that differs from stage 2.
    """
    key = ["fic_mis_date", "v_account_number", "v_lv_code"]
    latest = F.max(F.struct("load_ts", "n_eop_bal", "v_gl_code", "v_branch_code")).alias("latest")
    snapshots = _positions(spark, base_dir).groupBy(*key).agg(F.sum("n_eop_bal").alias("raw"), F.count(F.lit(1)).alias("n"), latest)
    forced = (F.col("latest.v_gl_code") == SUSPENSE_CODE) & (F.col("latest.v_branch_code") == SUSPENSE_BRANCH)
    one = F.lit(1).cast("bigint")

    def stage(number: int, value: Column, n_rows: Column) -> Column:
        return F.struct(F.lit(number).alias("stage"), money(value).alias("value"), n_rows.alias("n_rows"))

    stages = F.array(
        stage(1, F.col("raw"), F.col("n")),
        stage(2, F.col("latest.n_eop_bal"), one),
        stage(3, F.when(is_true(forced), F.lit(0)).otherwise(F.col("latest.n_eop_bal")), one),
    )
    # Every key comes from a feed row, so no stage is ever empty.
    return snapshots.select(*key, F.explode(stages).alias("s")).select(
        *key, "s.*", F.lit(True).alias("found"), F.lit(False).alias("first_empty")
    )


POSITION_VALUE_CHAIN_SQL = """
WITH raw AS (
  SELECT fic_mis_date, v_account_number, v_lv_code,
         CAST(sum(n_eop_bal) AS DECIMAL(38,3)) AS value, count(*) AS n_rows
  FROM product_positions GROUP BY ALL),
lat AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY fic_mis_date, v_account_number, v_lv_code
      ORDER BY load_ts DESC, n_eop_bal DESC, v_gl_code DESC NULLS LAST, v_branch_code DESC NULLS LAST) AS rn
    FROM product_positions) WHERE rn = 1)
SELECT fic_mis_date, v_account_number, v_lv_code, 1 AS stage, value, n_rows, true AS found, false AS first_empty FROM raw
UNION ALL
SELECT fic_mis_date, v_account_number, v_lv_code, 2, CAST(n_eop_bal AS DECIMAL(38,3)), 1, true, false FROM lat
UNION ALL
SELECT fic_mis_date, v_account_number, v_lv_code, 3,
       CAST(CASE WHEN v_gl_code = '190000001' AND v_branch_code = 'BR00000' THEN 0 ELSE n_eop_bal END AS DECIMAL(38,3)),
       1, true, false FROM lat
"""


#: Days after the reporting date on which the first report of its totals closes.
CLOSING_DAYS = 30


def restated_totals(spark: SparkSession, base_dir: str, closing_days: int = CLOSING_DAYS) -> DataFrame:
    """How far each month-end total has moved since it was first reported.

    ``reported`` totals the balances known when the report closed. ``late`` comes from accounts
    that arrived afterwards, ``restated`` from accounts whose balance changed; all three add
    up to ``latest``. Of several versions of an account the last loaded counts, then the larger balance.
    """
    zero = F.lit(0).cast("decimal(38,3)")
    version = F.struct("load_ts", "n_eop_bal")
    in_time = F.col("load_ts") < F.date_add("fic_mis_date", closing_days + 1).cast("timestamp")
    accounts = _positions(spark, base_dir).groupBy("fic_mis_date", "v_lv_code", "v_account_number").agg(
        F.max(F.when(in_time, version))["n_eop_bal"].alias("first"), F.max(version)["n_eop_bal"].alias("last"))
    total = lambda amount: F.coalesce(F.sum(amount), zero).cast("decimal(38,3)")
    return accounts.groupBy("fic_mis_date", "v_lv_code").agg(
        total(F.col("first")).alias("reported"),
        total(F.when(F.col("first").isNull(), F.col("last"))).alias("late"),
        total(F.col("last") - F.col("first")).alias("restated"),
        total(F.col("last")).alias("latest"),
        F.count_if(F.col("first").isNull()).alias("n_late"),
        F.count_if(F.col("first") != F.col("last")).alias("n_restated"),
    )


RESTATED_TOTALS_SQL = """
WITH a AS (
  SELECT fic_mis_date, v_lv_code, v_account_number, last(n_eop_bal ORDER BY load_ts, n_eop_bal) AS final,
         last(n_eop_bal ORDER BY load_ts, n_eop_bal) FILTER (WHERE load_ts < fic_mis_date + INTERVAL 31 DAY) AS early
  FROM product_positions GROUP BY ALL
)
SELECT fic_mis_date, v_lv_code, CAST(coalesce(sum(early), 0) AS DECIMAL(38,3)) AS reported,
       CAST(coalesce(sum(final) FILTER (WHERE early IS NULL), 0) AS DECIMAL(38,3)) AS late,
       CAST(coalesce(sum(final - early), 0) AS DECIMAL(38,3)) AS restated,
       CAST(sum(final) AS DECIMAL(38,3)) AS latest, count(*) FILTER (WHERE early IS NULL) AS n_late,
       count(*) FILTER (WHERE early <> final) AS n_restated
FROM a GROUP BY ALL
"""
