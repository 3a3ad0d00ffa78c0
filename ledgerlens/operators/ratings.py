"""Risk weights from the ratings of several agencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_true


def agency_weights(
    exposures: DataFrame, ratings: DataFrame, agencies: DataFrame, scales: DataFrame, weights: DataFrame, unrated: float
) -> DataFrame:
    """Weigh each exposure by its party's ratings from allowed agencies.

    * ``exposures``: party, party_type, day and any other columns, which are kept;
    * ``ratings``: party, agency, rating, valid_from, valid_to (null: still valid);
    * ``agencies``: agency, regulator_allows, bank_allows. Both must be true;
    * ``scales``: agency, rating, step. Each agency has its own letters;
    * ``weights``: party_type, step, risk_weight.

    Of several valid ratings of one agency the latest counts, and of those the worst. One
    rating gives its own weight, two give the higher one, and more give the higher of the
    two lowest. Ratings outside their agency's scale and steps without a weight don't count.
    Adds ``n_ratings`` and ``risk_weight``: ``unrated`` where no rating counts.

    Ratings are looked up once per party, type and day, so a party with many exposures
    costs no more than another.
    """
    key = ["party", "party_type", "day"]
    allowed = agencies.filter(is_true(F.col("regulator_allows")) & is_true(F.col("bank_allows"))).select("agency").distinct()
    usable = ratings.join(allowed, "agency").join(scales, ["agency", "rating"]).select("party", "agency", "step", "valid_from", "valid_to")
    valid = (F.col("valid_from") <= F.col("day")) & (F.coalesce("valid_to", "day") >= F.col("day"))
    steps = exposures.select(*key).distinct().join(usable, "party").filter(valid).groupBy(*key, "agency").agg(
        F.max(F.struct("valid_from", "step"))["step"].alias("step"))
    # One weight per agency, so these lists stay short.
    lists = steps.join(weights, ["party_type", "step"]).groupBy(*key).agg(F.sort_array(F.collect_list("risk_weight")).alias("_weights"))
    found = lists.select(*key, F.size("_weights").alias("n_ratings"), F.element_at("_weights", F.least(F.size("_weights"), F.lit(2))).alias("risk_weight"))
    return exposures.join(found, key, "left").withColumns({
        "n_ratings": F.coalesce("n_ratings", F.lit(0)), "risk_weight": F.coalesce("risk_weight", F.lit(unrated))})
