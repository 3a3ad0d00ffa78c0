"""The list and table forms of origin classification agree on every row."""

from __future__ import annotations

import os

from ledgerlens.operators import trace as V
from ledgerlens.sources.warehouse import read_table
from tests.conftest import data_root


def test_list_and_table_catalogs_agree(spark):
    pos = read_table(spark, os.path.join(data_root(), "odd"), "product_positions")
    # Catalog entries made up for the test.
    routine, feeds, blocked = ["GL_ADJ_PLSQL"], ["CORE_LOANS", "CARDS_SYS"], ["190000001 "]
    overrides = [("190000001", "BR00000"), ("110000001", None)]
    origins = V.origin_catalog_frame(spark, routine, feeds, ["OLD_PLSQL"])
    blocks = spark.createDataFrame([(c,) for c in blocked], "gl_code string")
    ovr = spark.createDataFrame(overrides, "gl_code string, branch string")
    cols = ["origin_type", "route", "blocked", "forced_zero", "enabled"]
    a = V.classify_origin(pos, origins, blocks, ovr).select(*pos.columns, *cols)
    b = V.classify_origin_lists(pos, routine, feeds, blocked, overrides, ["OLD_PLSQL"]).select(*pos.columns, *cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
