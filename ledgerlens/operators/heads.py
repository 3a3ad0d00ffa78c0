"""Capital-head formulas over the run-scoped head fact.

A head amount belongs to a scope (run, reporting date, entity, GAAP, forecast
date) and a component group. Formulas read a handful of heads per scope, so
every formula job starts with one conditional aggregate that turns the long
fact into one row per scope with a value column (and a presence flag) per
head it needs. The head filter reaches the Parquet scan, the aggregate is
partial before the shuffle, and no formula needs a self join per head.

Money stays decimal: head sums are cast to ``decimal(33,11)`` before any
arithmetic so that sums and differences keep all eleven decimal places
within Spark's 38-digit limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_true

HEAD_ID = "v_std_acct_head_id"
HEAD_AMOUNT = "n_std_acct_head_amt"
GROUP = "n_cap_comp_group_skey"
WORK = "decimal(33,11)"
OUT = "decimal(38,11)"


def has(code: str) -> str:
    return f"has_{code}"


def head_values(
    heads: DataFrame,
    keys: Sequence[str],
    codes: Sequence[str],
    head_col: str = HEAD_ID,
    amount_col: str = HEAD_AMOUNT,
) -> DataFrame:
    """One row per ``keys`` holding any of ``codes``: the summed value of each
    code (NULL when absent or all NULL) and a ``has_<code>`` presence flag."""
    rows = heads.filter(F.col(head_col).isin(list(codes)))
    aggs = []
    for c in codes:
        hit = F.col(head_col) == F.lit(c)
        aggs.append(F.sum(F.when(hit, F.col(amount_col))).cast(WORK).alias(c))
        aggs.append(F.max(hit).alias(has(c)))
    return rows.groupBy(*keys).agg(*aggs)


def value(code: str) -> Column:
    """A head's value with absence counted as 0."""
    return F.coalesce(F.col(code), F.lit(0).cast(WORK))


def value_or_null(code: str) -> Column:
    """A head's value with absence counted as 0; a head that is present but holds only NULLs stays NULL."""
    return F.when(is_true(F.col(has(code))), F.col(code)).otherwise(F.lit(0).cast(WORK))


def any_present(codes: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in codes:
        cond = cond | is_true(F.col(has(c)))
    return cond


def derive_heads(
    heads: DataFrame,
    scope: Sequence[str],
    group_formulas: Mapping[str, tuple[Column, Sequence[str]]],
    scope_sums: Mapping[str, str],
    group_col: str = GROUP,
) -> DataFrame:
    """Heads derived from other heads, in long form ``scope, group, head, amount``.

    ``group_formulas`` maps a derived head to (expression over head value
    columns, operand codes); it is evaluated per scope and component group
    and emitted where any operand exists. ``scope_sums`` maps a derived head
    to a code summed over all groups of the scope (group NULL), emitted where
    the code exists. Signs are kept; floors are part of the expressions.
    """
    codes = sorted({c for _, ops in group_formulas.values() for c in ops} | set(scope_sums.values()))
    per_group = head_values(heads, [*scope, group_col], codes)
    parts = []
    for name, (expr, ops) in group_formulas.items():
        parts.append(
            per_group.filter(any_present(ops)).select(
                *scope, group_col, F.lit(name).alias("head"), expr.cast(OUT).alias("amount")
            )
        )
    if scope_sums:
        per_scope = per_group.groupBy(*scope).agg(
            *[F.sum(F.col(c)).alias(c) for c in set(scope_sums.values())],
            *[F.max(has(c)).alias(has(c)) for c in set(scope_sums.values())],
        )
        for name, code in scope_sums.items():
            parts.append(
                per_scope.filter(is_true(F.col(has(code)))).select(
                    *scope, F.lit(None).cast("bigint").alias(group_col),
                    F.lit(name).alias("head"), F.col(code).cast(OUT).alias("amount"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def capital_waterfall(
    per_scope: DataFrame,
    gross: Sequence[str],
    deductions: Sequence[str],
) -> DataFrame:
    """Net CET1, AT1 and T2 after deductions, shortfalls falling upwards.

    ``gross`` and ``deductions`` name the CET1, AT1 and T2 head columns. A
    T2 shortfall (deductions above gross) is taken from AT1, and an AT1
    shortfall from CET1; every net tier is floored at 0.
    """
    g0, g1, g2 = (value(c) for c in gross)
    d0, d1, d2 = (value(c) for c in deductions)
    zero = F.lit(0).cast(WORK)
    s2 = F.greatest(d2 - g2, zero)
    s1 = F.greatest(d1 + s2 - g1, zero)
    return per_scope.withColumns(
        {
            "net_t2": F.greatest(g2 - d2, zero).cast(OUT),
            "net_at1": F.greatest(g1 - d1 - s2, zero).cast(OUT),
            "net_cet1": F.greatest(g0 - d0 - s1, zero).cast(OUT),
        }
    )


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when ``den`` is 0."""
    d = den.cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(num.cast("double") / d)


def capital_ratios(per_scope: DataFrame, cet1: str, at1: str, t2: str, rwa: str) -> DataFrame:
    """CET1, tier 1, T2 and total capital ratios over total RWA (0 when RWA is 0)."""
    c, a, t, r = value(cet1), value(at1), value(t2), value(rwa)
    return per_scope.withColumns(
        {
            "cet1_ratio": ratio(c, r),
            "tier1_ratio": ratio(c + a, r),
            "t2_ratio": ratio(t, r),
            "total_ratio": ratio(c + a + t, r),
        }
    )


def threshold_deductions(
    per_scope: DataFrame,
    cet1: str,
    items: Sequence[str],
    item_cap: float = 0.10,
    aggregate_cap: float = 0.15,
    weight: float = 2.5,
) -> DataFrame:
    """Threshold treatment: each item capped at ``item_cap`` x CET1, then the
    capped sum scaled down pro rata to ``aggregate_cap`` x CET1. The excess
    over what is kept is deducted; what is kept is risk weighted at ``weight``."""
    c = value(cet1).cast("double")
    capped = [F.least(value(i).cast("double"), c * F.lit(item_cap)) for i in items]
    total_capped = sum(capped[1:], capped[0])
    limit = c * F.lit(aggregate_cap)
    scale = F.when(total_capped == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), limit / total_capped)
    )
    kept = [k * scale for k in capped]
    total_items = sum([value(i).cast("double") for i in items[1:]], value(items[0]).cast("double"))
    total_kept = sum(kept[1:], kept[0])
    return per_scope.withColumns(
        {"deducted": total_items - total_kept, "rwa": F.lit(weight) * total_kept}
    )


def capital_buffers(
    ratios: DataFrame,
    rwa: str,
    minimums: tuple[float, float, float],
    buffer_rates: Mapping[str, float],
    quartile_ratios: Sequence[float] = (1.0, 0.8, 0.6, 0.4),
) -> DataFrame:
    """Buffer position from capital ratios (see :func:`capital_ratios`).

    The CET1 available for buffers is the smallest margin above the minimum
    CET1, tier-1 and total ratios (floored at 0). Each buffer amount is its
    rate times RWA; the excess (negative: shortfall) compares the available
    amount with their sum. The minimum conservation ratio comes from the
    quartile of the required buffer that the CET1 ratio falls in, counted
    from max(minimum CET1, 4.5%); above the top quartile nothing is
    conserved, and a scope without RWA keeps the default 1.
    """
    min_cet1, min_t1, min_total = minimums
    r = value(rwa).cast("double")
    available = F.greatest(
        F.least(
            F.col("cet1_ratio") - F.lit(min_cet1),
            F.col("tier1_ratio") - F.lit(min_t1),
            F.col("total_ratio") - F.lit(min_total),
        ),
        F.lit(0.0),
    )
    required_rate = sum(buffer_rates.values())
    base = max(min_cet1, 0.045)
    quarter = required_rate / len(quartile_ratios)
    cet1 = F.col("cet1_ratio")
    conservation = F.lit(1.0)
    for i in reversed(range(len(quartile_ratios))):
        lo, hi = base + i * quarter, base + (i + 1) * quarter
        conservation = F.when((cet1 > F.lit(lo)) & (cet1 <= F.lit(hi)), F.lit(quartile_ratios[i])).otherwise(
            conservation
        )
    conservation = (
        F.when(r == 0, F.lit(1.0)).when(cet1 > F.lit(base + required_rate), F.lit(0.0)).otherwise(conservation)
    )
    return ratios.withColumns(
        {
            "available_buffer_ratio": available,
            "available_buffer": available * r,
            **{f"{name}_buffer": F.lit(rate) * r for name, rate in buffer_rates.items()},
            "required_buffer": F.lit(required_rate) * r,
            "buffer_excess": available * r - F.lit(required_rate) * r,
            "conservation_ratio": conservation,
        }
    )


# Consolidation approaches under which an entity's amounts count in full.
NOT_REGULATED = "NOT_REGULATED"
FULL_WEIGHT_APPROACHES = ["FLCS", "FAGR", NOT_REGULATED]


def consolidate_ownership(
    amounts: DataFrame,
    entities: DataFrame,
    entity_col: str,
    amount_col: str,
    full_approaches: Sequence[str] = FULL_WEIGHT_APPROACHES,
) -> DataFrame:
    """Scale amounts by each entity's effective shareholding.

    ``entities`` has ``entity_col``, ``approach`` and ``share``. The
    effective share is 1 for fully consolidated, aggregated and
    non-regulated entities, the stated share otherwise, and 1 for an entity
    missing from the table. Adds ``effective_share`` and ``consolidated``.
    """
    e = entities.select(F.col(entity_col).alias("_e"), "approach", "share")
    out = amounts.join(e, F.col(entity_col) == F.col("_e"), "left").drop("_e")
    eff = F.when(F.col("approach").isNull() | F.col("approach").isin(list(full_approaches)), F.lit(1.0)).otherwise(
        F.coalesce(F.col("share").cast("double"), F.lit(0.0))
    )
    return out.withColumn("effective_share", eff).withColumn(
        "consolidated", F.col(amount_col).cast("double") * F.col("effective_share")
    )


def significant_holdings(holdings: DataFrame, by: Sequence[str], threshold: float = 0.10) -> DataFrame:
    """Group stake in each party: the sum of its entities' consolidated direct stakes.

    ``holdings`` has ``by``, ``party`` and ``consolidated`` (see :func:`consolidate_ownership`).
    A party is significant at or above ``threshold``.
    """
    stakes = holdings.groupBy(*by, "party").agg(F.sum("consolidated").alias("group_stake"))
    # Stakes have four decimals each way, so eight decimals hold every product exactly.
    return stakes.withColumn("significant", F.round("group_stake", 8) >= threshold)
