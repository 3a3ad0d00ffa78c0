"""Work on large groups grows no faster than the tables."""

from __future__ import annotations

import random

from ledgerlens.llm import jaccard
from tests.llm.test_groups import some_words


def test_parts_of_a_large_group_do_not_meet_in_all_pairs(spark, monkeypatch):
    r, base, rows = random.Random(4), some_words(1, 200), []
    for i in range(300):  # near copies, made up for the test
        copy = list(base)
        copy[r.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(copy)))
    pairs, written = [], jaccard.written

    def counted(df, job):
        out = written(df, job)
        pairs.append(out.count() if job == "jaccard_pairs" else 0)
        return out

    monkeypatch.setattr(jaccard, "written", counted)
    monkeypatch.setattr(jaccard, "FIRST_TILES", 1 << 62)  # the first pass finds nothing
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()
    assert {x.component for x in found} == {0}
    assert sum(pairs) < 20 * len(rows)
