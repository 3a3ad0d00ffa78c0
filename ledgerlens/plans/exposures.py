"""Jobs over netting pools as collateral pools and as funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.exposures import allocate_shared, look_through
from ledgerlens.sources.warehouse import read_table

POOL = "v_netting_pool_id"
DATE = "fic_mis_date"


def shared_collateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collateral of each pool allocated over all trades that share it, and what stays uncovered.

    A trade with a positive market value is an exposure, one with a positive hedge notional
    is a mitigant; a trade can be both.
    """
    trades = read_table(spark, base_dir, "otc_trades").filter(F.col(POOL).isNotNull())
    exposures, mitigants = (
        trades.filter(F.col(amount) > 0).select(DATE, POOL, F.col("n_trade_skey").alias("key"), F.col(amount).alias("amount"))
        for amount in ("n_mtm", "n_hedge_notional")
    )
    return allocate_shared(exposures, mitigants, [DATE, POOL]).withColumnsRenamed({"exposure_key": "exposure_skey", "mitigant_key": "mitigant_skey"})


SHARED_COLLATERAL_SQL = """
WITH e AS (
  SELECT fic_mis_date, v_netting_pool_id, n_trade_skey, n_mtm AS amount,
         sum(n_mtm) OVER (PARTITION BY fic_mis_date, v_netting_pool_id ORDER BY n_mtm DESC, n_trade_skey ROWS UNBOUNDED PRECEDING) AS upto
  FROM otc_trades WHERE n_mtm > 0 AND v_netting_pool_id IS NOT NULL
), m AS (
  SELECT fic_mis_date, v_netting_pool_id, n_trade_skey, n_hedge_notional AS amount,
         sum(n_hedge_notional) OVER (PARTITION BY fic_mis_date, v_netting_pool_id ORDER BY n_hedge_notional DESC, n_trade_skey ROWS UNBOUNDED PRECEDING) AS upto
  FROM otc_trades WHERE n_hedge_notional > 0 AND v_netting_pool_id IS NOT NULL
), covered AS (
  SELECT fic_mis_date, v_netting_pool_id, e.n_trade_skey AS exposure_skey, m.n_trade_skey AS mitigant_skey,
         least(e.upto, m.upto) - greatest(e.upto - e.amount, m.upto - m.amount) AS amount
  FROM e JOIN m USING (fic_mis_date, v_netting_pool_id)
), uncovered AS (
  SELECT fic_mis_date, v_netting_pool_id, n_trade_skey, -n_trade_skey,
         e.upto - greatest(e.upto - e.amount, coalesce((SELECT max(m.upto) FROM m WHERE m.fic_mis_date = e.fic_mis_date AND m.v_netting_pool_id = e.v_netting_pool_id), 0))
  FROM e
)
SELECT fic_mis_date, v_netting_pool_id, exposure_skey, mitigant_skey, CAST(amount AS DECIMAL(38,3)) AS amount
FROM (SELECT * FROM covered UNION ALL SELECT * FROM uncovered) WHERE amount > 0
"""


def nested_look_through(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pool of trades looked through as a fund, down to its last legs.

    The trades of a pool are its components, weighted by notional. A credit default swap
    stands for another fund: of those in which its counterparty trades that day the next one
    by name, after the last the first. All other trades are final legs.
    """
    trades = read_table(spark, base_dir, "otc_trades").filter((F.col("n_notional") > 0) & F.col(POOL).isNotNull())
    trades = trades.select(DATE, F.col(POOL).alias("fund"), "v_counterparty_code", "v_product_type", "n_trade_skey", "n_notional")
    totals = trades.groupBy(DATE, "fund").agg(F.sum("n_notional").alias("total"))
    party = Window.partitionBy(DATE, "v_counterparty_code").orderBy("fund")
    following = trades.select(DATE, "v_counterparty_code", "fund").distinct().withColumn(
        "following", F.coalesce(F.lead("fund").over(party), F.first("fund").over(party)))
    is_fund = F.col("v_product_type") == "CDS"
    components = trades.join(totals, [DATE, "fund"]).join(following, [DATE, "v_counterparty_code", "fund"]).select(
        DATE, "fund", F.when(is_fund, F.col("following")).otherwise(F.col("n_trade_skey").cast("string")).alias("leg"),
        is_fund.alias("is_fund"), (F.col("n_notional") / F.col("total")).cast("double").alias("weight"))
    return look_through(components, [DATE])
