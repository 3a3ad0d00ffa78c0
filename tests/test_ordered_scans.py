"""Skew-safe ordered scans agree with plain windows, including a hot group."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import relational as R


def _data(spark):
    rnd = random.Random(3)
    # Group 'hot' holds most rows; a NULL group and ties on the first key are included.
    rows = [("hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None]), rnd.randint(0, 50), i,
             None if rnd.random() < 0.2 else float(rnd.randint(0, 9))) for i in range(3000)]
    return spark.createDataFrame(rows, "g string, k int, id int, v double")


def test_ranged_row_number_matches_window(spark):
    df = _data(spark)
    order = [F.col("k"), F.col("id")]
    got = {(r.g, r.id): r.rn for r in R.ranged_row_number(df, ["g"], order, "rn").collect()}
    w = Window.partitionBy("g").orderBy(*order)
    exp = {(r.g, r.id): r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == exp
    glob = {r.id: r.rn for r in R.ranged_row_number(df, [], order, "rn").collect()}
    assert glob == {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}


def test_forward_fill_with_block_buckets(spark):
    df = _data(spark)
    got = {r.id: r.f for r in R.forward_fill(df, ["g"], [F.col("id")], "v", "f", ts_col=None,
                                             bucket=F.floor(F.col("id") / 97)).collect()}
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    exp = {r.id: r.f for r in df.withColumn("f", F.last("v", ignorenulls=True).over(w)).collect()}
    assert got == exp


def _timed(spark, hot_share):
    rnd = random.Random(5)
    # Times, values and groups can be missing, times repeat, and every tenth row comes twice.
    rows = [("hot" if rnd.random() < hot_share else rnd.choice([None, *map(str, range(99))]),
             None if rnd.random() < 0.05 else dt.datetime(2024, 1, 1) + dt.timedelta(minutes=10 * rnd.randint(0, 900)),
             i, None if rnd.random() < 0.4 else float(rnd.randint(0, 9))) for i in range(3000)]
    return spark.createDataFrame(rows + rows[::10], "g string, ts timestamp, id int, v double")


TIMED_ORDER = ["ts", "id", "v"]


def _sorted_rows(df):
    return sorted(map(str, df.collect()))


def _scan(df, job):
    return job(df, ["g"], [F.col(c) for c in TIMED_ORDER], "v", "f", ts_col="ts")


@pytest.mark.parametrize("hot_share", [0, 0.5])
def test_forward_fill_by_time_matches_window(spark, hot_share):
    df = _timed(spark, hot_share)
    w = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_last(), "id", "v").rowsBetween(Window.unboundedPreceding, 0)
    assert _sorted_rows(_scan(df, R.forward_fill)) == _sorted_rows(df.withColumn("f", F.last("v", ignorenulls=True).over(w)))


@pytest.mark.parametrize("hot_share", [0, 0.5])
def test_previous_value_matches_window(spark, hot_share):
    df = _timed(spark, hot_share)
    w = Window.partitionBy("g").orderBy(F.col("ts").asc_nulls_last(), "id", "v")
    assert _sorted_rows(_scan(df, R.previous_value)) == _sorted_rows(df.withColumn("f", F.lag("v").over(w)))


both_scans = pytest.mark.parametrize("job", [R.forward_fill, R.previous_value], ids=lambda f: f.__name__)


@both_scans
def test_scan_of_no_rows(spark, job):
    got = _scan(_timed(spark, 0).limit(0), job)
    assert got.columns == ["g", "ts", "id", "v", "f"] and got.collect() == []


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@both_scans
def test_rows_of_small_groups_are_shuffled_once(spark, job):
    plan = _plan(_scan(_timed(spark, 0), job))
    assert plan.count("Exchange") == 1 and "Join" not in plan


@both_scans
def test_large_groups_are_split(spark, job):
    plan = _plan(_scan(_timed(spark, 0.5), job))
    assert "date_trunc(hour" in plan and "Join" not in plan
