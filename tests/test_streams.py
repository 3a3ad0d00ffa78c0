"""Streaming upserts survive a restart without double counting."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from ledgerlens.plans import streams
from ledgerlens.sources.warehouse import SCHEMAS
from ledgerlens.streaming import upserts


def _positions(spark, rows):
    # Position rows made up for the test.
    full = [(d, acct, "LE01", None, None, None, None, None, None, None, None, None, Decimal(bal), None, None, None, ts)
            for d, acct, bal, ts in rows]
    return spark.createDataFrame(full, SCHEMAS["product_positions"])


def test_positions_stream_restart(spark, tmp_path):
    src = str(tmp_path / "positions")
    work = str(tmp_path / "work")
    d1, d2 = dt.date(2024, 3, 31), dt.date(2024, 6, 30)
    t = dt.datetime(2024, 7, 1)
    _positions(spark, [(d1, "A1", 10, t), (d1, "A2", 5, t), (d1, "A2", 5, t)]).coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(SCHEMAS["product_positions"]).option("maxFilesPerTrigger", 1).parquet(src)
    first = {tuple(r) for r in streams.load_positions_stream(spark, stream, work).collect()}
    assert {(r[1], float(r[3])) for r in first} == {("A1", 10.0), ("A2", 5.0)}
    # A restated row, a late row for an older date, and a tie on load time.
    _positions(spark, [(d1, "A1", 12, t + dt.timedelta(days=1)), (d2, "A1", 3, t),
                       (d2, "A1", 4, t)]).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(SCHEMAS["product_positions"]).option("maxFilesPerTrigger", 1).parquet(src)
    second = streams.load_positions_stream(spark, stream, work).collect()
    got = sorted((r.fic_mis_date, r.v_account_number, float(r.n_eop_bal)) for r in second)
    assert got == [(d1, "A1", 12.0), (d1, "A2", 5.0), (d2, "A1", 4.0)]
    # Rerunning with nothing new changes nothing.
    stream = spark.readStream.schema(SCHEMAS["product_positions"]).parquet(src)
    again = sorted((r.fic_mis_date, r.v_account_number, float(r.n_eop_bal))
                   for r in streams.load_positions_stream(spark, stream, work).collect())
    assert again == got
    # One version that holds all others gives the same table.
    latest = upserts.latest_version(streams.SNAPSHOT_KEY, ["load_ts", "n_eop_bal"])
    stored = spark.read.parquet(os.path.join(work, "snapshot")).drop("version").schema
    upserts.compact(spark, os.path.join(work, "snapshot"), os.path.join(work, "compacted"), stored, latest)
    rows = spark.read.parquet(os.path.join(work, "compacted")).collect()
    assert sorted((r.fic_mis_date, r.v_account_number, float(r.n_eop_bal)) for r in rows) == got


def test_log_stream_counts_distinct_ids(spark, tmp_path):
    src = str(tmp_path / "log")
    # Log rows made up for the test.
    rows = [(1, "B_1", "T", dt.datetime(2024, 1, 1, 10, 5), "info", "m"),
            (1, "B_1", "T", dt.datetime(2024, 1, 1, 10, 5), "info", "m"),
            (2, "B_1", "T", dt.datetime(2024, 1, 1, 10, 59), "INFO", "m"),
            (3, "B_1", "T", dt.datetime(2024, 1, 1, 9, 0), "ERROR", "m")]
    spark.createDataFrame(rows, SCHEMAS["run_log"]).coalesce(1).write.parquet(src)
    stream = spark.readStream.schema(SCHEMAS["run_log"]).parquet(src)
    got = sorted(tuple(r) for r in streams.count_log_stream(spark, stream, str(tmp_path / "w")).collect())
    assert got == [("B_1", dt.datetime(2024, 1, 1, 9), "ERROR", 1), ("B_1", dt.datetime(2024, 1, 1, 10), "INFO", 2)]
