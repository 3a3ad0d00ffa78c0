"""Work on many queries grows no faster than the tables."""

from __future__ import annotations

from ledgerlens.llm import nearest


def test_copies_of_queries_are_not_broadcast(spark, monkeypatch):
    plans, written = {}, nearest.written

    def noted(df, job):
        plans[job] = df._jdf.queryExecution().sparkPlan().toString()
        return written(df, job)

    monkeypatch.setattr(nearest, "written", noted)
    df = spark.range(60).selectExpr("id as vec_id", "array(id, 60 - id) as vector")
    assert nearest.nearest(df, df.filter("vec_id % 20 = 0"), 2).count() == 6
    assert "BroadcastHashJoin" not in plans["nearest_tiles"]
