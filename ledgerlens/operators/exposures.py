"""Collateral that several exposures share, and funds that hold other funds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.relational import ranged_running_sums
from ledgerlens.session import written

MONEY = "decimal(38,3)"


def allocate_shared(exposures: DataFrame, mitigants: DataFrame, pool: Sequence[str]) -> DataFrame:
    """Allocate the mitigants of each pool over the exposures that share them.

    Both tables have the ``pool`` columns, a unique ``key`` (long) and an ``amount`` above 0.
    Exposures are served from the largest on, mitigants used from the largest on, ties by
    smaller key. Laid end to end in this order, both sides are intervals of one line; where
    an exposure and a mitigant overlap, the mitigant covers it. So no amount is used twice,
    and the work grows with the number of rows, not with exposures times mitigants.

    Returns the pool, ``exposure_key``, ``mitigant_key`` and ``amount``. What the pool can't
    cover is a row with the negated exposure key as its mitigant.
    """
    pool = list(pool)

    def laid_out(rows: DataFrame, side: str) -> DataFrame:
        order = [F.col("amount").desc(), F.col("key")]
        sums = {"end": F.col("amount").cast(MONEY), "place": F.lit(1).cast("long")}
        placed = ranged_running_sums(rows.select(*pool, "key", "amount"), pool, order, sums)
        return placed.select(*pool, F.col("key").alias(f"{side}_key"), (F.col("end") - F.col("amount")).cast(MONEY).alias(f"{side}_start"),
                             F.col("end").cast(MONEY).alias(f"{side}_end"), F.col("place").alias(f"{side}_place"))

    served, used = laid_out(exposures, "exposure"), laid_out(mitigants, "mitigant")
    # At every start, as many intervals of a side are open or past as have started on it.
    starts = served.select(*pool, F.col("exposure_start").alias("at"), F.lit(0).alias("side"), F.col("exposure_place").alias("place")).union(
        used.select(*pool, "mitigant_start", F.lit(1), "mitigant_place"))
    starts = ranged_running_sums(starts, pool, [F.col("at"), F.col("side"), F.col("place")],
                                 {"exposure_place": (1 - F.col("side")).cast("long"), "mitigant_place": F.col("side").cast("long")})
    overlap = F.least("exposure_end", "mitigant_end") - F.col("at")
    covered = starts.join(served, [*pool, "exposure_place"]).join(used, [*pool, "mitigant_place"]).select(
        *pool, "exposure_key", "mitigant_key", overlap.cast(MONEY).alias("amount"))
    total = used.groupBy(*pool).agg(F.max("mitigant_end").alias("total"))
    open_from = F.greatest("exposure_start", F.coalesce("total", F.lit(0).cast(MONEY)))
    uncovered = served.join(total, pool, "left").select(
        *pool, "exposure_key", (-F.col("exposure_key")).alias("mitigant_key"), (F.col("exposure_end") - open_from).cast(MONEY).alias("amount"))
    return covered.union(uncovered).filter("amount > 0")


def look_through(components: DataFrame, by: Sequence[str]) -> DataFrame:
    """The last legs of every fund, with their weights multiplied along the way.

    ``components`` has the ``by`` columns, ``fund``, its component ``leg``, whether that
    ``is_fund``, and ``weight``. A fund that is already open on the way is not opened again
    but is a leg itself, so cycles end. Weights of several ways to a leg add up. Ways that
    have opened the same funds and stand at the same one are followed together.

    Returns ``by``, ``fund``, ``leg``, ``weight`` and ``depth``, the fewest funds opened to reach the leg.
    """
    by = list(by)
    inside = written(components.groupBy(*by, "fund", "leg", "is_fund").agg(F.sum("weight").alias("weight")), "look_through_components")
    inside = inside.withColumnsRenamed({"fund": "at", "weight": "share"})
    ways = inside.select(*by, F.col("at").alias("fund"), "at", F.array("at").alias("opened"), F.lit(1.0).alias("weight")).distinct()
    found, depth = [], 0
    while depth == 0 or not ways.isEmpty():
        depth += 1
        steps = written(ways.join(inside, [*by, "at"]).select(
            *by, "fund", "opened", "leg", (F.col("is_fund") & ~F.array_contains("opened", F.col("leg"))).alias("opens"), (F.col("weight") * F.col("share")).alias("weight")), "look_through_steps")
        found.append(steps.filter("not opens").select(*by, "fund", "leg", "weight", F.lit(depth).alias("depth")))
        ways = steps.filter("opens").groupBy(*by, "fund", F.col("leg").alias("at"), F.array_sort(F.concat("opened", F.array("leg"))).alias("opened")).agg(F.sum("weight").alias("weight"))
    legs = found[0]
    for more in found[1:]:
        legs = legs.union(more)
    return legs.groupBy(*by, "fund", "leg").agg(F.sum("weight").alias("weight"), F.min("depth").alias("depth"))
