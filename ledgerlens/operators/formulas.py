"""Values recomputed from formulas that build on each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import written

MONEY = "decimal(38,11)"


def flatten_formulas(terms: DataFrame) -> DataFrame:
    """Replace operands that have a formula themselves, level by level, until only stored ones are left.

    ``terms`` has one row per ``head`` and operand ``code`` with its ``factor``. The result has
    the same columns; a head that depends on itself, or on such a head, is missing.
    """
    waiting, solved = written(terms.select("head", "code", "factor"), "formula_terms"), None
    while True:
        blocked = waiting.join(waiting.select(F.col("head").alias("code")).distinct(), "code", "left_semi").select("head").distinct()
        ready = waiting.join(blocked, "head", "left_anti")
        if solved is not None:
            known = solved.select(F.col("head").alias("code"), F.col("code").alias("inner_code"), F.col("factor").alias("inner_factor"))
            ready = ready.join(known, "code", "left").select(
                "head", F.coalesce("inner_code", "code").alias("code"), (F.col("factor") * F.coalesce("inner_factor", F.lit(1))).alias("factor"))
        ready = written(ready.groupBy("head", "code").agg(F.sum("factor").alias("factor")), "formula_level")
        if ready.isEmpty():
            return ready if solved is None else solved
        solved = ready if solved is None else solved.union(ready)
        waiting = written(waiting.join(ready.select("head").distinct(), "head", "left_anti"), "formula_terms")


def recalculate(values: DataFrame, scope: Sequence[str], terms: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compare stored values with what their formulas give.

    ``values`` has the ``scope`` columns, ``head`` and ``stored``, one row per stored value;
    ``terms`` is as in :func:`flatten_formulas`. As formulas only add and subtract, each becomes
    one sum over stored values, and all are computed in a single pass over ``values``.

    Returns a row per scope and head with a formula, if the scope holds the head or an operand.
    An absent operand counts 0. ``status`` is the first that holds: ``cycle`` (the head depends
    on one that depends on itself, so nothing is expected), ``missing`` (nothing is stored),
    ``match``, ``operand`` (the value fits its stored operands, so one of them is wrong),
    ``override`` (0 is stored) or ``calculation``.
    """
    terms = written(terms.groupBy("head", "code").agg(F.sum("factor").alias("factor")), "formula_operands")
    flat = flatten_formulas(terms)
    none, factor = F.lit(0), F.col("factor")
    uses = flat.select("head", "code", factor.alias("deep"), none.alias("direct"), F.lit(False).alias("own"), F.lit(False).alias("shown")).union(
        terms.select("head", "code", none, factor, F.lit(False), F.lit(True))).union(
        terms.select("head", F.col("head").alias("code"), none, none, F.lit(True), F.lit(True)).distinct())
    uses = uses.groupBy("head", "code").agg(F.sum("deep").alias("deep"), F.sum("direct").alias("direct"), F.max("own").alias("own"), F.max("shown").alias("shown"))
    uses = uses.join(flat.select("head", F.lit(True).alias("solved")).distinct(), "head", "left")
    # Factors are small whole numbers; this type leaves room for the value's own digits.
    times = lambda name: F.sum(F.col("stored").cast("decimal(32,11)") * F.col(name).cast("decimal(5,0)")).cast(MONEY)
    found = values.withColumnRenamed("head", "code").join(uses, "code").groupBy(*scope, "head").agg(
        F.max(F.when(F.col("own"), F.col("stored"))).cast(MONEY).alias("stored"),
        F.when(F.max("solved"), times("deep")).alias("expected"), times("direct").alias("over_stored"), F.max("shown").alias("shown"))
    near = lambda name: F.abs(F.col("stored") - F.col(name)) <= F.lit(str(tolerance)).cast("decimal(11,10)")
    status = (F.when(F.col("expected").isNull(), "cycle").when(F.col("stored").isNull(), "missing").when(near("expected"), "match")
              .when(near("over_stored"), "operand").when(F.col("stored") == 0, "override").otherwise("calculation"))
    return found.filter("shown").select(*scope, "head", "stored", "expected", status.alias("status"))
