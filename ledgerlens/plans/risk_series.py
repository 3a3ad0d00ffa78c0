"""Jobs over the per-portfolio risk event series (the ``events`` table).

Each portfolio (``user_id``) carries a stream of risk measurements (``value``).
Rows of type ``error`` carry no usable measurement. Both jobs order a
portfolio's rows by ``(ts, event_id)``; rows tied on both are ordered by value
ascending with NULLs first, so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import relational as R
from ledgerlens.sources.warehouse import read_table

PORTFOLIO = "user_id"
ERROR_EVENT = "error"


def _series(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = read_table(spark, base_dir, "events").select(
        "event_id", "ts", PORTFOLIO, "event_type", "value"
    )
    usable = F.when(F.col("event_type") == F.lit(ERROR_EVENT), F.lit(None).cast("double"))
    return ev.withColumn("value", usable.otherwise(F.col("value"))).drop("event_type")


def _order():
    return [F.col("ts"), F.col("event_id"), F.col("value")]


def forward_fill_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest non-null risk value at or before each event of its portfolio."""
    out = R.forward_fill(
        _series(spark, base_dir), [PORTFOLIO], _order(), "value", "filled", ts_col="ts"
    )
    return out.select("event_id", PORTFOLIO, "ts", "filled")


FORWARD_FILL_RISK_SQL = """
WITH s AS (
  SELECT event_id, user_id, ts,
         CASE WHEN event_type = 'error' THEN NULL ELSE value END AS value
  FROM events)
SELECT event_id, user_id, ts,
       last_value(value IGNORE NULLS) OVER (
         PARTITION BY user_id
         ORDER BY ts ASC NULLS LAST, event_id, value ASC NULLS FIRST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM s
"""


def previous_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk value of the immediately preceding event of the same portfolio."""
    out = R.previous_value(
        _series(spark, base_dir), [PORTFOLIO], _order(), "value", "prev", ts_col="ts"
    )
    return out.select("event_id", PORTFOLIO, "ts", "prev")


PREVIOUS_VALUE_SQL = """
WITH s AS (
  SELECT event_id, user_id, ts,
         CASE WHEN event_type = 'error' THEN NULL ELSE value END AS value
  FROM events)
SELECT event_id, user_id, ts,
       lag(value) OVER (
         PARTITION BY user_id
         ORDER BY ts ASC NULLS LAST, event_id, value ASC NULLS FIRST) AS prev
FROM s
"""
