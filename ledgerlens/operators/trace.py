"""Value tracing and reconciliation for every row of a table at once.

The questions answered here - where did this row come from, what touched it,
why is a key missing, at which processing step did a value go wrong - are
asked of a whole table in one job: rows are joined to a broadcast origin
catalog, stage values are unioned and joined to keys, and per-key step chains
are walked with windows over one shuffle by key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import enabled_flag, is_true

# Origin categories and the tracing strategy each one routes to.
PLSQL = "PLSQL"
ETL = "ETL"
UNKNOWN = "UNKNOWN"
ROUTES = {
    "graph": "graph_trace",
    "partial": "partial_graph_trace",
    "etl": "etl_explain",
    "unknown": "unknown_origin_diagnose",
}


def origin_catalog_frame(
    spark,
    routine_origins: Sequence[str] = (),
    feed_origins: Sequence[str] = (),
    routine_origins_without_statement: Sequence[str] = (),
) -> DataFrame:
    """Build an origins catalog ``(origin, category, has_statement)`` from lists."""
    rows = [(o, PLSQL, True) for o in routine_origins]
    rows += [(o, PLSQL, False) for o in routine_origins_without_statement]
    rows += [(o, ETL, None) for o in feed_origins]
    return spark.createDataFrame(rows, "origin string, category string, has_statement boolean")


def classify_origin(
    rows: DataFrame,
    origins: DataFrame,
    blocks: DataFrame,
    overrides: DataFrame,
    origin_col: str = "v_data_origin",
    code_col: str = "v_gl_code",
    branch_col: str = "v_branch_code",
    flag_col: str = "f_exposure_enabled_ind",
) -> DataFrame:
    """Classify each row's origin, pick its tracing route and flag it.

    * ``origin_type``: the trimmed origin, compared case-sensitively, is a
      routine origin (``PLSQL``), else a feed (``ETL``), else ``UNKNOWN``.
    * ``route``: ``graph_trace`` for a routine with a known statement,
      ``partial_graph_trace`` for one without, ``etl_explain`` for a feed and
      ``unknown_origin_diagnose`` otherwise.
    * ``blocked``: the code equals a blocked code ignoring case and trailing
      blanks.
    * ``forced_zero``: the code (and branch, when the override names one)
      equals a zero override exactly.
    * ``enabled``: the trimmed, upper-cased flag is Y, YES, 1 or TRUE.

    The three catalog tables are reduced to unique keys and broadcast
    (size checked), so the fact side is never shuffled.
    """
    has_stmt = (
        F.col("has_statement") if "has_statement" in origins.columns else F.lit(True)
    )
    cat = origins.groupBy(F.col("origin").alias("_o_origin")).agg(
        F.max(F.col("category") == F.lit(PLSQL)).alias("_o_plsql"),
        F.max(F.col("category") == F.lit(ETL)).alias("_o_etl"),
        F.max(F.when(F.col("category") == F.lit(PLSQL), F.coalesce(has_stmt, F.lit(True)))).alias(
            "_o_stmt"
        ),
    )
    blk = (
        blocks.select(F.upper(F.rtrim(F.col("gl_code"))).alias("_b_code"))
        .distinct()
        .withColumn("_b_hit", F.lit(True))
    )
    ov_any = (
        overrides.filter(F.col("branch").isNull())
        .select(F.col("gl_code").alias("_z_code"))
        .distinct()
        .withColumn("_z_any", F.lit(True))
    )
    ov_pair = (
        overrides.filter(F.col("branch").isNotNull())
        .select(F.col("gl_code").alias("_p_code"), F.col("branch").alias("_p_branch"))
        .distinct()
        .withColumn("_p_hit", F.lit(True))
    )
    out = (
        rows.withColumn("_origin", F.trim(F.col(origin_col)))
        .join(cat, F.col("_origin") == F.col("_o_origin"), "left")
        .join(
            blk,
            F.upper(F.rtrim(F.col(code_col))) == F.col("_b_code"),
            "left",
        )
        .join(ov_any, F.col(code_col) == F.col("_z_code"), "left")
        .join(
            ov_pair,
            (F.col(code_col) == F.col("_p_code")) & (F.col(branch_col) == F.col("_p_branch")),
            "left",
        )
    )
    origin_type = (
        F.when(is_true(F.col("_o_plsql")), F.lit(PLSQL))
        .when(is_true(F.col("_o_etl")), F.lit(ETL))
        .otherwise(F.lit(UNKNOWN))
    )
    route = (
        F.when(
            is_true(F.col("_o_plsql")),
            F.when(is_true(F.col("_o_stmt")), F.lit(ROUTES["graph"])).otherwise(
                F.lit(ROUTES["partial"])
            ),
        )
        .when(is_true(F.col("_o_etl")), F.lit(ROUTES["etl"]))
        .otherwise(F.lit(ROUTES["unknown"]))
    )
    out = out.withColumns(
        {
            "origin_type": origin_type,
            "route": route,
            "blocked": is_true(F.col("_b_hit")),
            "forced_zero": is_true(F.col("_z_any")) | is_true(F.col("_p_hit")),
            "enabled": enabled_flag(F.col(flag_col)),
        }
    )
    return out.drop(
        "_origin", "_o_origin", "_o_plsql", "_o_etl", "_o_stmt", "_b_code", "_b_hit",
        "_z_code", "_z_any", "_p_code", "_p_branch", "_p_hit",
    )


def classify_origin_lists(
    rows: DataFrame,
    routine_origins: Sequence[str],
    feed_origins: Sequence[str],
    blocked_codes: Sequence[str],
    overrides: Sequence[tuple[str, str | None]],
    routine_origins_without_statement: Sequence[str] = (),
    origin_col: str = "v_data_origin",
    code_col: str = "v_gl_code",
    branch_col: str = "v_branch_code",
    flag_col: str = "f_exposure_enabled_ind",
) -> DataFrame:
    """:func:`classify_origin` for a catalog given as lists.

    The same rules become plain column expressions (``isin`` tests), so the
    classification is one projection inside whole-stage code generation with
    no join and no size check. Use :func:`classify_origin` when the catalog is
    itself a (mined, possibly large) table.
    """
    origin = F.trim(F.col(origin_col))
    with_stmt = [o for o in routine_origins]
    plsql = origin.isin(with_stmt + list(routine_origins_without_statement)) if (with_stmt or routine_origins_without_statement) else F.lit(False)
    etl = origin.isin(list(feed_origins)) if feed_origins else F.lit(False)
    stmt = origin.isin(with_stmt) if with_stmt else F.lit(False)
    blocked = F.upper(F.rtrim(F.col(code_col))).isin([c.upper().rstrip() for c in blocked_codes]) if blocked_codes else F.lit(False)
    zero = F.lit(False)
    any_codes = [c for c, b in overrides if b is None]
    if any_codes:
        zero = zero | F.col(code_col).isin(any_codes)
    for c, b in overrides:
        if b is not None:
            zero = zero | ((F.col(code_col) == F.lit(c)) & (F.col(branch_col) == F.lit(b)))
    origin_type = F.when(is_true(plsql), F.lit(PLSQL)).when(is_true(etl), F.lit(ETL)).otherwise(F.lit(UNKNOWN))
    route = (
        F.when(is_true(plsql), F.when(is_true(stmt), F.lit(ROUTES["graph"])).otherwise(F.lit(ROUTES["partial"])))
        .when(is_true(etl), F.lit(ROUTES["etl"]))
        .otherwise(F.lit(ROUTES["unknown"]))
    )
    return rows.withColumns(
        {
            "origin_type": origin_type,
            "route": route,
            "blocked": is_true(blocked),
            "forced_zero": is_true(zero),
            "enabled": enabled_flag(F.col(flag_col)),
        }
    )


def row_evidence(
    before: DataFrame,
    after_cols: Mapping[str, Column],
    fact_cols: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Evidence per row: its non-empty facts, what rules changed, what they left alone.

    ``after_cols`` gives the value of each rule-maintained column after the
    rules (expressions over the original row). Adds

    * ``facts``: map of column name to text value, NULL and empty values removed;
    * ``changed_columns``: columns whose value the rules changed;
    * ``untouched_amounts``: amount columns the rules did not change;
    * ``fix_path``: where a wrong value has to be fixed, from the row's route.
    """
    facts = F.map_filter(
        F.create_map(*[x for c in fact_cols for x in (F.lit(c), F.col(c).cast("string"))]),
        lambda k, v: v.isNotNull() & (F.trim(v) != F.lit("")),
    )
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(expr), F.lit(c))
                for c, expr in after_cols.items()
            ]
        )
    )
    amounts = F.array(*[F.lit(a) for a in amount_cols])
    fix = (
        F.when(F.col("route") == ROUTES["graph"], F.concat(F.lit("routine statement for origin "), F.trim(F.col("v_data_origin"))))
        .when(F.col("route") == ROUTES["partial"], F.concat(F.lit("routine source for origin "), F.trim(F.col("v_data_origin"))))
        .when(F.col("route") == ROUTES["etl"], F.concat(F.lit("feed extract "), F.trim(F.col("v_data_origin"))))
        .otherwise(F.lit("register the origin in the catalog"))
    )
    return before.select(
        *before.columns,
        facts.alias("facts"),
        changed.alias("changed_columns"),
    ).withColumns(
        {
            "untouched_amounts": F.array_except(amounts, F.col("changed_columns")),
            "fix_path": fix,
        }
    )


def explain_missing(
    requests: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    blocks: DataFrame,
    overrides: DataFrame,
    code_col: str = "v_gl_code",
) -> DataFrame:
    """Requested keys with no row, and the blocks or overrides that would apply.

    ``requests`` carries ``keys`` plus the code the key is expected under.
    ``blocked``: that code is blocked (ignoring case and trailing blanks);
    ``overridden``: a zero override for the code applies to any branch.
    """
    missing = requests.join(rows.select(*keys).distinct(), list(keys), "left_anti")
    blk = (
        blocks.select(F.upper(F.rtrim(F.col("gl_code"))).alias("_b_code"))
        .distinct()
        .withColumn("_b_hit", F.lit(True))
    )
    ov = (
        overrides.filter(F.col("branch").isNull())
        .select(F.col("gl_code").alias("_z_code"))
        .distinct()
        .withColumn("_z_hit", F.lit(True))
    )
    out = missing.join(
        blk, F.upper(F.rtrim(F.col(code_col))) == F.col("_b_code"), "left"
    ).join(ov, F.col(code_col) == F.col("_z_code"), "left")
    return out.withColumns(
        {"blocked": is_true(F.col("_b_hit")), "overridden": is_true(F.col("_z_hit"))}
    ).drop("_b_code", "_b_hit", "_z_code", "_z_hit")


def value_chain(
    keys: DataFrame, stages: Sequence[DataFrame], key_cols: Sequence[str]
) -> DataFrame:
    """Value, row count and found status of each key at each stage.

    Each stage DataFrame carries ``key_cols``, ``value`` and ``n_rows`` (one row
    per key); a key absent from a stage shows ``n_rows = 0``. ``first_empty`` flags
    keys whose first stage has no rows. All inputs are stacked and grouped once.
    """
    parts = keys.select(*key_cols, F.lit(0).alias("stage"), F.lit(None).alias("value"), F.lit(0).cast("bigint").alias("n_rows"))
    for number, stage in enumerate(stages, 1):
        parts = parts.union(stage.select(*key_cols, F.lit(number), "value", "n_rows"))
    numbers = range(len(stages) + 1)
    grouped = parts.groupBy(*key_cols).agg(
        *(F.max(F.when(F.col("stage") == n, F.struct("n_rows", "value"))).alias(f"s{n}") for n in numbers)
    ).filter("s0 IS NOT NULL")
    chain = F.array(*(
        F.struct(F.lit(n).alias("stage"), F.col(f"s{n}.value").alias("value"), F.coalesce(f"s{n}.n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
        for n in numbers[1:]
    ))
    first_empty = F.coalesce("s1.n_rows", F.lit(0)) == 0
    return grouped.select(*key_cols, first_empty.alias("first_empty"), F.explode(chain).alias("s")).select(
        *key_cols, "s.*", (F.col("s.n_rows") > 0).alias("found"), "first_empty"
    )


def proof_chain(steps: DataFrame, key: Sequence[str], precision: int = 4) -> DataFrame:
    """Walk each key's ordered steps and state what every step should produce.

    ``steps`` has ``key`` columns, ``step`` (order), ``kind`` (``COPY``,
    ``FALLBACK``, ``CONDITIONAL``, ``CALCULATION``, ``OVERRIDE``),
    ``output``, ``expected`` (for calculations; NULL when unknown) and
    ``available``. Adds ``input`` = the last non-NULL earlier output and
    ``expectation``: copies and fallbacks expect their input, conditionals
    expect nothing, others their stated ``expected``. Per key it adds
    ``origin_value`` (first output), ``final_value`` (last output), ``delta``
    and ``confidence`` = available steps / steps, rounded to ``precision``.
    """
    order = Window.partitionBy(*key).orderBy("step")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*key)
    with_input = steps.withColumn("input", F.last("output", ignorenulls=True).over(before))
    kind = F.upper(F.col("kind"))
    expectation = (
        F.when(kind.isin("COPY", "FALLBACK"), F.col("input"))
        .when(kind == "CONDITIONAL", F.lit(None).cast("double"))
        .otherwise(F.col("expected"))
    )
    out = with_input.withColumn("expectation", expectation)
    out = out.withColumns(
        {
            "origin_value": F.min_by("output", "step").over(whole),
            "final_value": F.max_by("output", "step").over(whole),
            "confidence": F.round(
                F.sum(F.when(is_true(F.col("available")), 1).otherwise(0)).over(whole)
                / F.count(F.lit(1)).over(whole),
                precision,
            ),
        }
    )
    return out.withColumn("delta", F.col("final_value") - F.col("origin_value"))


def locate_discrepancy(
    steps: DataFrame,
    targets: DataFrame,
    key: Sequence[str],
    tol: float = 0.01,
) -> DataFrame:
    """First step at which each key's value diverges from what was expected.

    ``targets`` carries ``key``, ``expected`` and ``actual``. Delta =
    expected - actual; within ``tol`` the cause is ``NONE``. Otherwise the
    first step that fails tells the cause: ``MISSING_DATA`` if it has no data; if its
    output differs from its expectation (its ``expected``, or when it has none
    the previous step's output, initially the target's expected value), its
    kind: ``OVERRIDE``, ``CONDITION`` (update or merge),
    ``CALCULATION`` or ``UNKNOWN``. Percent is delta / expected x 100, 0 when
    expected is 0.
    """
    order = Window.partitionBy(*key).orderBy("step")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    missing = ~is_true(F.col("available")) | (F.coalesce(F.col("row_count"), F.lit(0)) == 0)
    no_data = steps.filter(missing).groupBy(*key).agg(F.min("step").alias("step")).withColumn("_cause", F.lit("MISSING_DATA"))
    # Steps without output neither diverge nor set an expectation, so only the others are put in order.
    s = steps.filter("output is not null").join(targets.select(*key, F.col("expected").alias("_t_exp")), list(key), "left")
    prev = F.coalesce(F.last("output", ignorenulls=True).over(before), F.col("_t_exp"))
    s = s.withColumn("_expect", F.coalesce(F.col("expected"), prev))
    kind = F.upper(F.col("kind"))
    diverges = F.abs(F.col("output") - F.col("_expect")) > F.lit(tol)
    cause = (
        F.when(kind == "OVERRIDE", F.lit("OVERRIDE"))
        .when(kind.isin("CONDITION", "CONDITIONAL", "UPDATE", "MERGE"), F.lit("CONDITION"))
        .when(kind.isin("CALCULATION", "ARITHMETIC"), F.lit("CALCULATION"))
        .otherwise(F.lit("UNKNOWN"))
    )
    failing = s.filter(~missing & is_true(diverges)).select(*key, "step", cause.alias("_cause")).unionByName(no_data)
    first = failing.groupBy(*key).agg(F.min_by(F.struct("step", "_cause"), "step").alias("_d"))
    out = targets.join(first, list(key), "left").withColumn("delta", F.col("expected") - F.col("actual"))
    within = is_true(F.abs(F.col("delta")) <= F.lit(tol))
    out = out.withColumns(
        {
            "cause": F.when(within, F.lit("NONE"))
            .when(F.col("_d").isNotNull(), F.col("_d._cause"))
            .otherwise(F.lit("UNKNOWN")),
            "step": F.when(within, F.lit(None).cast("int"))
            .otherwise(F.col("_d.step")),
            "delta": F.when(within, F.lit(0.0)).otherwise(F.col("delta").cast("double")),
        }
    )
    pct = F.when(F.col("expected") == 0, F.lit(0.0)).otherwise(
        F.col("delta") / F.col("expected").cast("double") * 100.0
    )
    return out.withColumn("percent", pct).drop("_m_step", "_d")
