"""Code ranges against a test of every range per row; codes and ranges are made up."""

from __future__ import annotations

import random
from collections import Counter

from ledgerlens.operators.relational import range_join

RANGES = "head string, entity string, low string, high string"


def test_ranges_find_the_same_codes_as_a_full_comparison(spark):
    r = random.Random(3)
    codes = [None, "", "1", "10", "100", "11", "2", "20-A", "20-a", "é", "zz"]
    rows = [(r.choice(["A", "B", None]), r.choice(codes), n) for n in range(200)]
    ranges = [(f"H{n}", r.choice(["A", "B", "C", None]), r.choice(codes), r.choice(codes)) for n in range(60)]
    ranges += ranges[:5]
    expected = Counter()
    for head, entity, low, high in ranges:
        hits = [x for x in rows if None not in (entity, low, high, x[1]) and x[0] == entity and low.encode() <= x[1].encode() <= high.encode()]
        expected.update((head, entity, low, high, *x) for x in hits or [(None, None, None)])
    left, right = spark.createDataFrame(rows, "unit string, code string, n int"), spark.createDataFrame(ranges, RANGES)
    found = Counter(map(tuple, range_join(left, right, [("entity", "unit")], "code", "low", "high").collect()))
    assert found == expected
    matched = Counter(map(tuple, range_join(left, right, [("entity", "unit")], "code", "low", "high", keep_unmatched=False).collect()))
    assert matched == Counter({k: n for k, n in expected.items() if k[-1] is not None})


def test_ranges_without_rows(spark):
    rows, ranges = spark.createDataFrame([], "unit string, code string"), spark.createDataFrame([("H", "A", "1", "2")], RANGES)
    assert [tuple(x) for x in range_join(rows, ranges, [("entity", "unit")], "code", "low", "high").collect()] == [("H", "A", "1", "2", None, None)]
