"""Relational building blocks: filters, joins, aggregates, windows and set operations.

Every operator takes DataFrames and returns a DataFrame; column names, codes
and rates are arguments. Design rules that hold throughout:

* Small dimension tables (bands, catalogs, charts of accounts) are broadcast
  only after their row count is checked against a bound; above the bound the
  join falls back to a shuffle join that adaptive execution can re-plan.
* Large groups are reduced by an aggregate that is joined back, instead of a
  window whose whole partition would have to sit in one task.
* Ordered scans (forward fill, lag) of large groups are split into time
  buckets: a window inside each bucket plus a carry computed over the much
  smaller per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_true
from ledgerlens.session import checkpoint_root

def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


# ---------------------------------------------------------------------------
# Filters and predicates
# ---------------------------------------------------------------------------


def filter_rows(
    df: DataFrame, filters: Mapping[str, object], columns: Sequence[str] | None = None
) -> DataFrame:
    """AND of equality filters; a ``None`` or ``""`` value means no filter."""
    cond = F.lit(True)
    for name, value in filters.items():
        if value is None or value == "":
            continue
        cond = cond & (F.col(name) == F.lit(value))
    out = df.filter(cond)
    return out.select(*columns) if columns else out


def conditional_update(
    df: DataFrame, updates: Sequence[tuple[Column, Mapping[str, Column]]]
) -> DataFrame:
    """Apply ``UPDATE ... SET ... WHERE`` statements in order.

    Each update is ``(condition, {column: new_value})``. A NULL condition is
    false. Later updates see the values written by earlier ones, because each
    step replaces its columns before the next condition is evaluated.
    """
    out = df
    for cond, sets in updates:
        hit = is_true(cond)
        out = out.withColumns(
            {name: F.when(hit, value).otherwise(F.col(name)) for name, value in sets.items()}
        )
    return out


def rule_expressions(
    rules: Sequence[tuple[Column, Mapping[str, Column]]]
) -> dict[str, Column]:
    """The new value of every column a decision table sets, as one expression each.

    The first true rule (a NULL condition is false) picks the value; a column
    the firing rule does not set keeps its old value, as does a row no rule
    matches. All expressions refer to the original row.
    """
    targets: list[str] = []
    for _, sets in rules:
        for name in sets:
            if name not in targets:
                targets.append(name)
    exprs = {}
    for name in targets:
        expr = None
        for cond, sets in rules:
            value = sets.get(name, F.col(name))
            expr = (
                F.when(is_true(cond), value)
                if expr is None
                else expr.when(is_true(cond), value)
            )
        exprs[name] = expr.otherwise(F.col(name))
    return exprs


def apply_rules(
    df: DataFrame, rules: Sequence[tuple[Column, Mapping[str, Column]]]
) -> DataFrame:
    """Decision table: the first true rule picks the new values of its columns.

    All rules are evaluated on the original row in one projection, so no rule
    sees another rule's output.
    """
    return df.withColumns(rule_expressions(rules))


def override_values(
    df: DataFrame,
    overrides: DataFrame,
    code_col: str,
    branch_col: str,
    values: Mapping[str, Column],
    override_code: str = "gl_code",
    override_branch: str = "branch",
) -> DataFrame:
    """Force ``values`` on rows whose code (and branch) is listed in ``overrides``.

    An override with a NULL branch applies to every branch of its code; one
    with a branch applies only to rows carrying exactly that branch.
    """
    ov = overrides.select(
        F.col(override_code).alias("_ov_code"), F.col(override_branch).alias("_ov_branch")
    )
    any_branch = (
        ov.filter(F.col("_ov_branch").isNull())
        .select("_ov_code")
        .distinct()
        .withColumn("_ov_any", F.lit(True))
    )
    pairs = (
        ov.filter(F.col("_ov_branch").isNotNull())
        .distinct()
        .withColumn("_ov_pair", F.lit(True))
    )
    joined = (
        df.join(any_branch, F.col(code_col) == F.col("_ov_code"), "left")
        .drop("_ov_code")
        .join(
            pairs,
            (F.col(code_col) == F.col("_ov_code"))
            & (F.col(branch_col) == F.col("_ov_branch")),
            "left",
        )
        .drop("_ov_code", "_ov_branch")
    )
    hit = is_true(F.col("_ov_any")) | is_true(F.col("_ov_pair"))
    return joined.withColumns(
        {name: F.when(hit, value).otherwise(F.col(name)) for name, value in values.items()}
    ).drop("_ov_any", "_ov_pair")


# ---------------------------------------------------------------------------
# Joins
# ---------------------------------------------------------------------------


def star_enrich(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    attributes: Mapping[str, str],
    missing: Mapping[str, str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Join a fact table to a dimension on a code.

    ``attributes`` maps dimension columns to output names. ``dim`` must have
    one row per key. Facts whose key is NULL or has no dimension row get the
    ``missing`` member values instead (for a left join).
    """
    picked = dim.select(
        F.col(dim_key).alias("_dim_key"),
        F.lit(True).alias("_dim_hit"),
        *[F.col(src).alias(dst) for src, dst in attributes.items()],
    )
    out = fact.join(picked, F.col(fact_key) == F.col("_dim_key"), how)
    if missing:
        out = out.withColumns(
            {
                dst: F.when(is_true(F.col("_dim_hit")), F.col(dst)).otherwise(F.lit(val))
                for dst, val in missing.items()
            }
        )
    return out.drop("_dim_key", "_dim_hit")


def effective_dated_join(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    attributes: Sequence[str] = (),
) -> DataFrame:
    """As-of lookup: the dimension version whose inclusive range holds the date.

    An equi-join on ``keys`` with a ``between`` residual; facts that fall in a
    gap keep NULL attributes. Skewed keys are split by adaptive skew-join
    handling on the fact side.
    """
    d = dim.select(
        *[F.col(k).alias(f"_d_{k}") for k in keys],
        F.col(valid_from).alias("_d_from"),
        F.col(valid_to).alias("_d_to"),
        *[F.col(a) for a in attributes],
    )
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_d_{k}"))
    cond = cond & F.col(date_col).between(F.col("_d_from"), F.col("_d_to"))
    return fact.join(d, cond, "left").drop(*[f"_d_{k}" for k in keys], "_d_from", "_d_to")


def range_join(
    rows: DataFrame,
    ranges: DataFrame,
    entity_cols: Sequence[tuple[str, str]],
    code_col: str,
    from_col: str,
    to_col: str,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Inclusive text range match per entity, by default keeping ranges with no match.

    ``entity_cols`` pairs (range column, row column) that must be equal. The distinct
    codes of an entity are numbered in text order, so that a range covers a run of numbers
    and finds its codes by equality; no row is tested against ranges that it is not in.
    One task orders the codes of one entity, which its chart of accounts bounds.
    Overlapping and repeated ranges match a row once each. Ranges without any match -
    including empty ranges whose start is above their end, and those with a NULL border or
    entity - appear once with NULL row columns.
    """
    range_cols = ranges.columns
    row_only = [c for c in rows.columns if c not in range_cols]
    entity = [rc for rc, _ in entity_cols]
    span = [*entity, "_from", "_to"]
    ranges = ranges.withColumns({"_from": F.col(from_col), "_to": F.col(to_col)})
    codes = rows.select(*(F.col(xc).alias(rc) for rc, xc in entity_cols), F.col(code_col).alias("_code")).dropna().distinct()

    # A range starts just before its first code and ends just behind its last one.
    start = F.struct(F.col("_from").alias("_code"), F.lit(0).alias("_kind"))
    end = F.struct(F.col("_to").alias("_code"), F.lit(2).alias("_kind"))
    borders = ranges.select(*span).dropna().distinct().select("*", F.inline(F.array(start, end)))
    points = borders.unionByName(codes.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy(*entity).orderBy("_code", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    points = points.withColumn("_place", F.count(F.when(F.col("_kind") == 1, 1)).over(so_far))
    runs = points.filter("_kind != 1").groupBy(*span).agg(
        F.max(F.when(F.col("_kind") == 0, F.col("_place") + 1)).alias("_first"),
        F.max(F.when(F.col("_kind") == 2, F.col("_place"))).alias("_last"),
    ).filter("_first <= _last").select(*span, F.explode(F.sequence("_first", "_last")).alias("_place"))
    held = runs.join(points.filter("_kind = 1").select(*entity, "_place", "_code"), [*entity, "_place"]).select(*span, "_code")

    known = ranges.join(held, span)
    cond = F.col("_code") == F.col(code_col)
    for rc, xc in entity_cols:
        cond = cond & (F.col(rc) == F.col(xc))
    matched = known.join(rows.select(*row_only), cond).select(*range_cols, *row_only)
    if not keep_unmatched:
        return matched
    unmatched = ranges.join(held, span, "left_anti").select(*range_cols)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def band_assign(
    df: DataFrame, bands: Sequence[tuple[float | None, float | None, str]], value_col: str, closed: str = "right"
) -> DataFrame:
    """Numeric band lookup with ``(lo, hi]`` (``closed='right'``) or ``[lo, hi]`` edges.

    ``bands`` holds (lo, hi, label); None is an open end. Adds ``band``. A value on an edge that
    two closed bands share gives a row for each; one in no band, or NULL, has a NULL band.
    """
    v = F.col(value_col)
    labels = []
    for lo, hi, label in bands:
        inside = v.isNotNull()
        if lo is not None:
            inside = inside & (v > F.lit(lo) if closed == "right" else v >= F.lit(lo))
        if hi is not None:
            inside = inside & (v <= F.lit(hi))
        labels.append(F.when(inside, F.lit(label)))
    return df.select("*", F.explode_outer(F.array_compact(F.array(*labels))).alias("band"))


def membership_flags(
    df: DataFrame, other: DataFrame, key: str, other_key: str
) -> DataFrame:
    """Adds ``in_other``, ``not_exists`` and the three-valued ``not_in`` of ``key``.

    ``not_in`` follows SQL ``NOT IN``: NULL when the key is NULL, or when it
    has no match and the other side holds a NULL; otherwise the negation of
    ``in_other``.
    """
    keys = other.select(F.col(other_key).alias("_m_key")).filter(
        F.col("_m_key").isNotNull()
    ).distinct().withColumn("_m_hit", F.lit(True))
    other_has_null = other.filter(F.col(other_key).isNull()).limit(1).count() > 0
    out = df.join(keys, F.col(key) == F.col("_m_key"), "left")
    in_other = is_true(F.col("_m_hit"))
    not_in = (
        F.when(F.col(key).isNull(), F.lit(None).cast("boolean"))
        .when(in_other, F.lit(False))
        .when(F.lit(other_has_null), F.lit(None).cast("boolean"))
        .otherwise(F.lit(True))
    )
    return out.withColumns(
        {"in_other": in_other, "not_exists": ~in_other, "not_in": not_in}
    ).drop("_m_key", "_m_hit")


def lookup_with_fallback(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    value: str,
    lookup_value: str,
) -> DataFrame:
    """Replace ``value`` by the lookup's value for the key, else keep the row's own.

    ``lookup`` must be unique on ``lookup_key``.
    """
    lk = lookup.select(F.col(lookup_key).alias("_lk_key"), F.col(lookup_value).alias("_lk_val"))
    out = df.join(lk, F.col(key) == F.col("_lk_key"), "left")
    return out.withColumn(value, F.coalesce(F.col("_lk_val"), F.col(value))).drop(
        "_lk_key", "_lk_val"
    )


def inherit_attributes(
    df: DataFrame,
    scope: Sequence[str],
    key: str,
    parent_key: str,
    columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Recipient rows (non-NULL ``parent_key``) copy ``columns`` from a donor.

    The donor is a row of the same ``scope`` whose ``key`` equals the
    recipient's ``parent_key``; among several, the one smallest by ``order``,
    then by the copied values (NULLs last), so the choice is deterministic.
    Recipients without a donor keep their own values; other rows pass through
    untouched (they are never shuffled by the NULL parent key).
    """
    recipients = df.filter(F.col(parent_key).isNotNull())
    others = df.filter(F.col(parent_key).isNull())
    wanted = recipients.select(
        *[F.col(s).alias(f"_w_{s}") for s in scope], F.col(parent_key).alias("_w_key")
    ).distinct()
    cond = F.lit(True)
    for s in scope:
        cond = cond & (F.col(s) == F.col(f"_w_{s}"))
    cond = cond & (F.col(key) == F.col("_w_key"))
    donors = (
        df.join(wanted, cond, "left_semi")
        .groupBy(*[F.col(s).alias(f"_d_{s}") for s in scope], F.col(key).alias("_d_key"))
        .agg(
            F.min_by(
                F.struct(*[F.col(c).alias(f"_d_{c}") for c in columns]),
                F.struct(
                    *[F.col(o) for o in order],
                    *[F.struct(F.col(c).isNull(), F.col(c)) for c in columns],
                ),
            ).alias("_donor")
        )
    )
    jcond = F.lit(True)
    for s in scope:
        jcond = jcond & (F.col(s) == F.col(f"_d_{s}"))
    jcond = jcond & (F.col(parent_key) == F.col("_d_key"))
    filled = recipients.join(donors, jcond, "left")
    has_donor = F.col("_d_key").isNotNull()
    filled = filled.withColumns(
        {
            c: F.when(has_donor, F.col(f"_donor._d_{c}")).otherwise(F.col(c))
            for c in columns
        }
    ).select(*df.columns)
    return others.unionByName(filled)


def mapping_grid(*dims: DataFrame) -> DataFrame:
    """Every combination of the distinct rows of several dimensions, for rules to fill."""
    grid, *rest = [d.distinct() for d in dims]
    for d in rest:
        grid = grid.crossJoin(d)
    return grid


def convert_currency(
    df: DataFrame,
    rates: DataFrame,
    keys: Sequence[tuple[str, str]],
    amounts: Mapping[str, str],
    rate_col: str = "rate",
    scale: int = 3,
) -> DataFrame:
    """Multiply amount columns by a rate looked up on key pairs (row, rate table).

    ``amounts`` maps source columns to output columns. A missing rate or
    amount gives NULL. Results are rounded half up to ``scale`` places.
    """
    r = rates.select(
        *[F.col(rk).alias(f"_r_{i}") for i, (_, rk) in enumerate(keys)],
        F.col(rate_col).alias("_rate"),
    )
    cond = F.lit(True)
    for i, (xk, _) in enumerate(keys):
        cond = cond & (F.col(xk) == F.col(f"_r_{i}"))
    out = df.join(r, cond, "left")
    return out.withColumns(
        {
            dst: F.round(F.col(src).cast("decimal(38,10)") * F.col("_rate"), scale).cast(
                f"decimal(38,{scale})"
            )
            for src, dst in amounts.items()
        }
    ).drop(*[f"_r_{i}" for i in range(len(keys))], "_rate")


def expand_legs(
    contracts: DataFrame,
    components: DataFrame,
    key: str,
    component_key: str,
    amount_cols: Sequence[str],
    weight_col: str = "weight",
    leg_no: str = "leg_id",
) -> DataFrame:
    """Look-through: one row per contract leg, amounts scaled by the leg weight.

    Contracts without components stay as a single leg 1 with weight 1.
    ``leg_no`` numbers the components of a key from 1, and so the legs of each
    contract.
    """
    comp = components.withColumnRenamed(component_key, "_c_key")
    joined = contracts.join(comp, F.col(key) == F.col("_c_key"), "left")
    w = F.coalesce(F.col(weight_col).cast("double"), F.lit(1.0))
    out = joined.withColumns({a: F.col(a).cast("double") * w for a in amount_cols})
    return out.withColumn("leg_no", F.coalesce(F.col(leg_no), F.lit(1))).drop("_c_key")


# ---------------------------------------------------------------------------
# Aggregations
# ---------------------------------------------------------------------------


def aggregate(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Column], count_as: str = "n_rows"
) -> DataFrame:
    """Grouped (or, with ``by=[]``, global) aggregate with a row count."""
    aggs = [F.count(F.lit(1)).alias(count_as)] + [m.alias(n) for n, m in measures.items()]
    return df.groupBy(*by).agg(*aggs)


def distinct_count(df: DataFrame, by: Sequence[str], column: str, alias: str) -> DataFrame:
    """Exact number of distinct non-NULL values of ``column`` per group."""
    return df.groupBy(*by).agg(F.count_distinct(F.col(column)).alias(alias))


def head_rollup(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    heads: Mapping[str, Column],
    having: Column | None = None,
    head_col: str = "head",
    amount_col: str = "amount",
) -> DataFrame:
    """Conditional sums of detail rows into heads, one output row per group and head.

    ``heads`` maps head codes to row conditions. All heads are summed in one
    aggregate; the result is unpivoted to long form. ``having`` filters the
    long rows (it may reference ``amount_col``).
    """
    sums = rows.groupBy(*by).agg(
        *[F.sum(F.when(is_true(cond), F.col(value))).alias(f"_h{i}") for i, cond in enumerate(heads.values())]
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(h).alias(head_col), F.col(f"_h{i}").alias(amount_col))
                for i, h in enumerate(heads.keys())
            ]
        )
    ).alias("_s")
    out = sums.select(*by, stack).select(*by, "_s.*")
    return out.filter(having) if having is not None else out


def pivot_parameters(
    params: DataFrame, key: str, name_col: str, value_col: str, names: Mapping[str, str]
) -> DataFrame:
    """Key/value rows to one row per ``key``: a column per known name, ``MAX`` on repeats.

    ``names`` maps parameter names (matched exactly) to output column names.
    Implemented as conditional aggregates, so unknown names are ignored and
    the output schema is fixed.
    """
    return params.groupBy(key).agg(
        *[
            F.max(F.when(F.col(name_col) == F.lit(n), F.col(value_col))).alias(out)
            for n, out in names.items()
        ]
    )


def weighted_average(
    df: DataFrame, by: Sequence[str], value: Column, weight: Column, alias: str
) -> DataFrame:
    """Σ w·x / Σ w per group, 0 when Σ w is 0 (rows with a NULL term skipped)."""
    ok = value.isNotNull() & weight.isNotNull()
    num = F.sum(F.when(ok, weight.cast("double") * value.cast("double")))
    den = F.sum(F.when(ok, weight.cast("double")))
    return df.groupBy(*by).agg(
        F.when(is_true(den != 0), num / den).otherwise(F.lit(0.0)).alias(alias)
    )


def snapshot_compare(
    df: DataFrame, keys: Sequence[str], value: str, start, end, date_col: str = "fic_mis_date"
) -> DataFrame:
    """Both endpoint values per key side by side, with a delta only when both exist.

    Filters to the two dates (pushed to the scan), then one aggregate per key
    computes both sides. Keys present at either date are kept; equal dates
    collapse to one value with delta 0.
    """
    d = F.col(date_col)
    rows = df.filter(d.isin(start, end))
    agg = rows.groupBy(*keys).agg(
        F.sum(F.when(d == F.lit(start), F.col(value))).alias("start_val"),
        F.sum(F.when(d == F.lit(end), F.col(value))).alias("end_val"),
        F.max(d == F.lit(start)).alias("_has_start"),
        F.max(d == F.lit(end)).alias("_has_end"),
    )
    both = F.col("_has_start") & F.col("_has_end")
    return agg.withColumn(
        "delta", F.when(both, F.col("end_val") - F.col("start_val"))
    ).drop("_has_start", "_has_end")


def zero_result_audit(
    df: DataFrame,
    probes: DataFrame,
    date_col: str,
    probe_col: str,
    value: str,
) -> DataFrame:
    """Flag probe totals that are 0 or NULL although the date has rows.

    One scan computes per (date, probe value) the total and per date the row
    count; the probes (date x value) are left-joined to both.
    """
    cell = df.groupBy(date_col, probe_col).agg(
        F.sum(F.col(value)).alias("total"), F.count(F.lit(1)).alias("_cell_rows")
    )
    per_date = cell.groupBy(date_col).agg(F.sum("_cell_rows").alias("date_rows"))
    out = (
        probes.join(cell.drop("_cell_rows"), [date_col, probe_col], "left")
        .join(per_date, [date_col], "left")
        .withColumn("date_rows", F.coalesce(F.col("date_rows"), F.lit(0)).cast("bigint"))
    )
    return out.withColumn(
        "suspicious",
        (F.col("date_rows") > 0) & (F.col("total").isNull() | (F.col("total") == 0)),
    )


# ---------------------------------------------------------------------------
# Windows
# ---------------------------------------------------------------------------


def pro_rata(
    df: DataFrame, by: Sequence[str], total: Column, weight: str, alias: str
) -> DataFrame:
    """Allocate a group total in proportion to ``weight``: total·w / Σ w.

    The group sums are computed by an aggregate and joined back (not a
    window), so a group holding a large share of rows is still split across
    tasks. The allocation is 0 unless Σ w > 0 and the row weight is not NULL.
    """
    sums = df.groupBy(*by).agg(
        total.alias("_pr_total"), F.sum(F.col(weight)).alias("_pr_w")
    )
    out = df.join(sums, list(by), "left")
    w = F.col(weight).cast("double")
    tw = F.col("_pr_w").cast("double")
    alloc = F.when(
        is_true(F.col("_pr_w") > 0) & F.col(weight).isNotNull(),
        F.coalesce(F.col("_pr_total").cast("double"), F.lit(0.0)) * w / tw,
    ).otherwise(F.lit(0.0))
    return out.withColumn(alias, alloc).drop("_pr_total", "_pr_w")


def cumulative_share(
    df: DataFrame, by: Sequence[str], order: str, amount: str, descending: bool = True
) -> DataFrame:
    """Running amount share by ``order`` within each group; ties share a value.

    Rows are first reduced to one row per (group, order value), so the
    window only sees the distinct order values of a group. A zero total
    gives 0; a row whose order value is NULL gets a NULL share otherwise.
    """
    per = df.groupBy(*by, order).agg(F.sum(F.col(amount)).alias("_cs_amt"))
    o = F.col(order).desc() if descending else F.col(order).asc()
    running = (
        Window.partitionBy(*by).orderBy(o).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    whole = Window.partitionBy(*by)
    # A NULL order value compares with nothing, so its running amount is NULL.
    cum = F.when(F.col(order).isNotNull(), F.sum("_cs_amt").over(running))
    tot = F.sum("_cs_amt").over(whole)
    share = F.when(is_true(tot != 0), cum.cast("double") / tot.cast("double")).otherwise(
        F.lit(0.0)
    )
    return per.withColumn("share", share).drop("_cs_amt")


def _left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where NULL keys match NULL keys (NULL groups keep their carry)."""
    r = right.select(*[F.col(k).alias(f"_nj_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_nj_{k}"))
    return left.join(r, cond, "left").drop(*[f"_nj_{k}" for k in keys])


def _large_groups(df: DataFrame, by: Sequence[str]) -> Column:
    """Whether a row's group holds more than a quarter of the rows of an average shuffle partition.

    There are at most four such groups for each shuffle partition. They are looked up once,
    so that all parts of a plan agree on them.
    """
    group = F.xxhash64(F.lit(0), *by)
    limit = df.count() / (4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sizes = df.groupBy(group.alias("_group")).count()
    return group.isin([r["_group"] for r in sizes.filter(F.col("count") > limit).collect()])


def _latest_value(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value: str,
    alias: str,
    bucket: Column,
    split: Column,
    until: int,
    ignorenulls: bool,
) -> DataFrame:
    """The last ``value`` of a group in ``order``, up to ``until`` rows from the current row.

    Groups for which ``split`` is true are scanned bucket by bucket, others in one go. What
    a bucket takes over from the earlier ones of its group is put before its rows as a row
    of its own, so the rows themselves are shuffled once and joined with nothing.
    """
    rows = df.withColumns({"_bucket": F.when(split, bucket), "_turn": F.when(bucket.isNull(), 2).otherwise(1)})
    position = F.struct(*order)
    if ignorenulls:
        position = F.when(F.col(value).isNotNull(), position)
    ends = rows.filter(split).groupBy(*by, "_bucket").agg(F.max_by(value, position).alias("_end"))
    earlier = Window.partitionBy(*by).orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = ends.select(
        *by, "_bucket", F.lit(0).alias("_turn"), F.last("_end", ignorenulls).over(earlier).alias(value)
    ).filter(F.col(value).isNotNull())
    so_far = Window.partitionBy(*by, "_bucket").orderBy("_turn", *order).rowsBetween(
        Window.unboundedPreceding, until
    )
    out = rows.unionByName(carried, allowMissingColumns=True).withColumn(
        alias, F.last(value, ignorenulls).over(so_far)
    )
    return out.filter(F.col("_turn") > 0).drop("_bucket", "_turn")


def forward_fill(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value: str,
    alias: str,
    ts_col: str | None,
    bucket_unit: str = "hour",
    bucket: Column | None = None,
) -> DataFrame:
    """Carry the last non-NULL ``value`` forward per group in ``order``.

    The ordered scan of a large group is split by time bucket
    (``date_trunc(bucket_unit, ts)``), so a hot group spreads over many tasks.
    ``order`` must start with ``ts_col``; rows with a NULL time come after
    every timed row of their group. Instead of a time bucket, any ``bucket``
    expression that is ordered like ``order`` (for example a step number divided
    by a block size) can be given; it then splits every group.
    """
    split = _large_groups(df, by) if bucket is None else F.lit(True)
    if bucket is None:
        bucket = F.date_trunc(bucket_unit, F.col(ts_col))
    return _latest_value(df, by, order, value, alias, bucket, split, until=0, ignorenulls=True)


def previous_value(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    value: str,
    alias: str,
    ts_col: str,
    bucket_unit: str = "hour",
) -> DataFrame:
    """``LAG(value)`` per group in ``order``: the immediately preceding row's value.

    Large groups are split by time bucket like in :func:`forward_fill`; the first row of
    a bucket takes the last row (NULL or not) of the latest earlier bucket.
    """
    bucket = F.date_trunc(bucket_unit, F.col(ts_col))
    return _latest_value(
        df, by, order, value, alias, bucket, _large_groups(df, by), until=-1, ignorenulls=False
    )


def rank_ratings(
    ratings: DataFrame, by: Sequence[str], weight: str, rating_key: str
) -> DataFrame:
    """Dense rank of the ratings of an exposure by risk weight, the lowest weight first.

    Adds ``n_distinct_weights``. Only where all ratings agree on one weight is a
    rating ``eligible``: the one with the lowest rating key. Missing weights
    rank last and do not count as a weight.
    """
    every = Window.partitionBy(*by)
    ranked = ratings.withColumns({
        "weight_rank": F.dense_rank().over(every.orderBy(F.col(weight).asc_nulls_last())),
        "n_distinct_weights": F.size(F.collect_set(weight).over(every)),
        "_first": F.row_number().over(every.orderBy(F.col(weight).isNull(), F.col(rating_key).asc_nulls_last())) == 1,
    })
    return ranked.withColumn("eligible", (F.col("n_distinct_weights") == 1) & F.col("_first")).drop("_first")


def allocation_rank(
    links: DataFrame,
    pool: str,
    pool_kind: str,
    one_to_one_order: Sequence[Column],
    one_to_many_order: Sequence[Column],
    existing_rank: str | None = None,
) -> DataFrame:
    """Order of mitigants within a pool, by a pool-kind specific ordering.

    Pools of kind ``ONE_TO_ONE`` and ``ONE_TO_MANY`` are ranked by their own
    ordering; other pools keep ``existing_rank``. Each ordering must end with
    a unique key, so the dense rank equals the row number, which is computed
    by range partitions: a pool holding most rows still spans many tasks.
    """
    keep = F.col(existing_rank) if existing_rank else F.lit(None).cast("int")
    parts = []
    for kind, order in (("ONE_TO_ONE", one_to_one_order), ("ONE_TO_MANY", one_to_many_order)):
        rows = links.filter(F.col(pool_kind) == F.lit(kind))
        ranked = ranged_row_number(rows, [pool], list(order), "allocation_rank")
        parts.append(ranked.withColumn("allocation_rank", F.col("allocation_rank").cast("int")))
    other = links.filter(~F.coalesce(F.col(pool_kind).isin("ONE_TO_ONE", "ONE_TO_MANY"), F.lit(False)))
    parts.append(other.withColumn("allocation_rank", keep.cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Set operations
# ---------------------------------------------------------------------------


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION``: identical rows collapse (NULLs compare equal)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """SQL ``UNION ALL`` by column name."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def missing_rows(required: DataFrame, present: DataFrame) -> DataFrame:
    """SQL ``MINUS``: distinct required rows absent from ``present``."""
    return required.subtract(present)


def densify(
    df: DataFrame, grid: DataFrame, keys: Sequence[str], fill: Mapping[str, Column]
) -> DataFrame:
    """Add rows for grid cells absent from ``df``, with ``fill`` values."""
    absent = grid.join(df.select(*keys).distinct(), list(keys), "left_anti")
    return df.unionByName(absent.withColumns(dict(fill)), allowMissingColumns=True)


def split_sub_exposures(
    exposures: DataFrame,
    mitigants: DataFrame,
    key: Sequence[str],
    exposure: str,
    mitigant_amount: str,
    mitigant_key: str,
) -> DataFrame:
    """Sub-exposures: one covered row per (exposure, mitigant), one uncovered row.

    Mitigants of an exposure cover its positive amount in ``mitigant_key``
    order: each covers min(its amount, what is still uncovered). The
    uncovered remainder, when positive, gets a row whose account is the
    exposure's account prefixed by ``-`` (the negated key). Exposures
    without mitigants yield only the uncovered row.
    """
    acct = key[-1]
    w = Window.partitionBy(*key).orderBy(F.col(mitigant_key)).rowsBetween(Window.unboundedPreceding, -1)
    j = exposures.join(mitigants, list(key), "inner")
    base = F.greatest(F.col(exposure).cast("double"), F.lit(0.0))
    before = F.coalesce(F.sum(F.col(mitigant_amount).cast("double")).over(w), F.lit(0.0))
    covered = F.least(F.col(mitigant_amount).cast("double"), F.greatest(base - before, F.lit(0.0)))
    rows = j.select(
        *key, F.col(acct).alias("v_parent_account"), mitigant_key,
        F.col(exposure).cast("double").alias("n_exposure"), covered.alias("n_covered"),
    )
    total = rows.groupBy(*key).agg(F.sum("n_covered").alias("_cov"))
    unc = exposures.join(total, list(key), "left").select(
        *[F.concat(F.lit("-"), F.col(k)).alias(k) if k == acct else F.col(k) for k in key],
        F.col(acct).alias("v_parent_account"),
        F.lit(None).cast("string").alias(mitigant_key),
        F.col(exposure).cast("double").alias("n_exposure"),
        (F.greatest(F.col(exposure).cast("double"), F.lit(0.0)) - F.coalesce("_cov", F.lit(0.0))).alias("n_covered"),
    ).filter(F.col("n_covered") > 0)
    return rows.unionByName(unc).withColumnRenamed("n_covered", "n_amount")


def ranged_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    alias: str,
) -> DataFrame:
    """``row_number()`` per group in ``order``, as long, that never puts a group in one task."""
    return ranged_running_sums(df, group, order, {alias: F.lit(1).cast("long")})


def ranged_running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Running sums per group in ``order``, up to and including each row.

    Rows are range-partitioned on (group, order) into as many parts as shuffles have,
    summed inside each part, and shifted by the sums of the earlier parts of the same
    group. The table of part sums has one row for each part per group, so even a group
    holding most rows (or the whole table, with ``group=[]``) is spread over many tasks.
    ``order`` must be a total order for the results to be deterministic.
    """
    keys = [F.col(g) for g in group]
    parted = df.repartitionByRange(*keys, *order).withColumn("_rp", F.spark_partition_id())
    # Materialised once: the range bounds come from a sample, and the running
    # sums and the part sums must be taken from the same partitioning.
    checkpoint_root(df.sparkSession)
    so_far = Window.partitionBy("_rp", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = parted.withColumns({a: F.sum(c).over(so_far) for a, c in sums.items()} | {f"_v_{a}": c for a, c in sums.items()}).checkpoint()
    parts = local.groupBy("_rp", *group).agg(*[F.sum(f"_v_{a}").alias(f"_s_{a}") for a in sums])
    earlier = Window.partitionBy(*group).orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_rp", *group, *[F.coalesce(F.sum(f"_s_{a}").over(earlier), F.lit(0)).alias(f"_o_{a}") for a in sums])
    out = _left_join_null_safe(local, offsets, ["_rp", *group])
    return out.withColumns({a: F.col(a) + F.col(f"_o_{a}") for a in sums}).drop("_rp", *[f"_{x}_{a}" for a in sums for x in "vo"])
