"""Streaming loads of position snapshots and batch run logs.

Both jobs read their table's files as a stream, merge every micro-batch into
a versioned table under the shared work folder, and return that table once
all available input has been processed. Late and restated rows are merged,
never dropped; progress is checkpointed so that a restarted job neither
loses nor double counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir
from ledgerlens.sources.warehouse import SCHEMAS, table_path
from ledgerlens.streaming import upserts as U

SNAPSHOT_KEY = ["fic_mis_date", "v_account_number", "v_lv_code"]
SNAPSHOT_COLUMNS = [*SNAPSHOT_KEY, "n_eop_bal", "load_ts"]
# Input bytes of one micro-batch at most.
BATCH_BYTES = 64 * 2**30


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The files of table ``name`` as a stream, many files per micro-batch.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream watches folders.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    if U.is_file(spark, path):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def load_positions_stream(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Keep the latest version (by load time, then larger balance) of every
    account snapshot."""
    latest = U.latest_version(SNAPSHOT_KEY, ["load_ts", "n_eop_bal"])
    return U.run_upsert_stream(
        stream.select(*SNAPSHOT_COLUMNS), os.path.join(work, "snapshot"), os.path.join(work, "checkpoint"), latest
    )


def positions_stream_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming snapshot load: latest version of each account snapshot."""
    work = new_work_dir(spark, "positions_stream_latest")
    return load_positions_stream(spark, _stream(spark, base_dir, "product_positions"), work)


POSITIONS_STREAM_LATEST_SQL = """
SELECT fic_mis_date, v_account_number, v_lv_code,
       arg_max(n_eop_bal, (load_ts, n_eop_bal)) AS n_eop_bal, max(load_ts) AS load_ts
FROM product_positions GROUP BY ALL
"""


def count_log_stream(spark: SparkSession, stream: DataFrame, work: str) -> DataFrame:
    """Distinct log messages per batch run, hour and severity.

    Distinct message ids are stored, and the counts are taken from them.
    """
    ids = stream.select(
        "v_batch_run_id",
        U.hour_of("d_log_ts").alias("hour"),
        F.upper("v_severity").alias("severity"),
        "n_log_id",
    )
    stored = U.run_upsert_stream(ids, os.path.join(work, "message_ids"), os.path.join(work, "checkpoint"), U.distinct_rows)
    return stored.groupBy("v_batch_run_id", "hour", "severity").agg(
        F.count_distinct("n_log_id").alias("n")
    )


def run_log_stream_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming count of log messages by severity per batch run and hour."""
    work = new_work_dir(spark, "run_log_stream_counts")
    return count_log_stream(spark, _stream(spark, base_dir, "run_log"), work)


RUN_LOG_STREAM_COUNTS_SQL = """
SELECT v_batch_run_id, date_trunc('hour', d_log_ts) AS hour, upper(v_severity) AS severity,
       count(DISTINCT n_log_id) AS n
FROM run_log GROUP BY ALL
"""
