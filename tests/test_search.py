"""Vector search, keyword reranking and name suggestions against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd

from ledgerlens.operators import search as S


def _brute_topk(rows, k):
    from collections import Counter

    out = []
    usable = [r for r in rows if r[1] is not None and r[2] is not None and len(r[1]) > 0
              and all(x is not None for x in r[1]) and np.linalg.norm(np.array(r[1], float)) > 0]
    common = max(Counter(len(r[1]) for r in usable).items(), key=lambda kv: (kv[1], kv[0]))[0]
    usable = [r for r in usable if len(r[1]) == common]
    for qid, qv, lab in usable:
        q = np.array(qv, float)
        cands = []
        for did, dv, dlab in usable:
            if dlab != lab or did == qid or len(dv) != len(qv):
                continue
            d = np.array(dv, float)
            cands.append((1 - q.dot(d) / np.linalg.norm(q) / np.linalg.norm(d), did))
        cands.sort()
        out += [(qid, did, dist, r) for r, (dist, did) in enumerate(cands[:k], 1)]
    return sorted(out)


def test_vector_topk_matches_brute_force_across_tiles(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(size=4)], int(i % 3)) for i in range(60)]
    # Odd rows: a zero vector, a NULL vector, a vector with a NULL element,
    # another length, a NULL label and exact duplicates of a vector.
    rows += [(100, [0.0, 0.0, 0.0, 0.0], 0), (101, None, 0), (102, [1.0, None, 0.0, 0.0], 0),
             (103, [1.0, 2.0, 3.0], 0), (104, [1.0, 2.0, 3.0], 0), (105, [1.0, 0.0, 0.0, 0.0], None),
             (106, rows[0][1], 0), (107, rows[0][1], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    # Compare with the float32 values Spark stores.
    stored = [(r.vec_id, r.embedding, r.label) for r in df.collect()]
    expected = _brute_topk(stored, 5)
    for tile in (3, 7, 1000):
        got = sorted(tuple(r) for r in S.vector_topk(df, "vec_id", "embedding", "label", 4, k=5, tile_rows=tile)
                     .select("query_id", "vec_id", "distance", "rank").collect())
        assert [g[:2] + g[3:] for g in got] == [e[:2] + e[3:] for e in expected]
        assert max(abs(g[2] - e[2]) for g, e in zip(got, expected)) < 1e-12


def test_keyword_penalty_rerank(spark):
    # Hits, query texts and document texts are made up for the test.
    hits = spark.createDataFrame(
        [(1, 10, 0.30), (1, 11, 0.40), (1, 12, 0.35), (2, 20, 0.10), (3, 10, 0.20)],
        "query_id long, vec_id long, distance double",
    )
    queries = spark.createDataFrame([(1, "Alpha beta"), (2, "tiny"), (3, None)], "query_id long, _query_text string")
    texts = spark.createDataFrame([(10, "nothing here"), (11, "the ALPHABET soup"), (20, "tiny words")],
                                  "vec_id long, _hit_text string")
    got = sorted((tuple(r) for r in S.keyword_penalty_rerank(hits, queries, texts, keep=2).collect()),
                 key=lambda r: (r[0], r[3]))
    # 'alpha' is found inside 'ALPHABET' (case-insensitive); 'beta' is not.
    assert got[0][:2] == (1, 11) and abs(got[0][2] - 0.25) < 1e-12 and got[0][3] == 1
    assert got[1][:2] == (1, 10) and got[1][3] == 2
    # 'tiny' has four letters, so it counts.
    assert got[2][:2] == (2, 20) and abs(got[2][2] - (0.10 - 0.15)) < 1e-12 and got[2][3] == 1
    # A query without text and a hit without text keep their distance.
    assert got[3] == (3, 10, 0.20, 1)


def test_hits_of_one_document_are_reranked_in_blocks(spark, monkeypatch):
    count, most = S._count_found, 2 * S.BLOCK_HITS

    def counted(pairs: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        assert len(pairs) <= most
        return count(pairs, docs)

    monkeypatch.setattr(S, "_count_found", counted)
    n = 5 * S.BLOCK_HITS
    hits = spark.range(n).selectExpr("id as query_id", "explode(array(-1L, -2L - id)) as vec_id", "0.5D as distance")
    queries = spark.range(n).selectExpr("id as query_id", "concat('common word', id) as _query_text")
    texts = spark.createDataFrame([(-1, "a common text")], "vec_id long, _hit_text string")
    got = S.keyword_penalty_rerank(hits, queries, texts, keep=1).collect()
    assert sorted(r.query_id for r in got) == list(range(n))
    assert {(r.vec_id, round(r.score, 9)) for r in got} == {(-1, 0.35)}


def test_similar_names(spark):
    unknown = spark.createDataFrame([("LOAD_GL",), ("ZZZ",)], "name string")
    known = spark.createDataFrame([("LOAD_GLS",), ("load_gl2",), ("LOAD_PP",), ("X",)], "name string")
    got = [tuple(r) for r in S.similar_names(unknown, known, "name").orderBy("unknown", "rank").collect()]
    assert [g[1] for g in got] == ["LOAD_GLS", "load_gl2", "LOAD_PP"]
    assert abs(got[0][2] - 0.875) < 1e-12 and got[2][3] == 3
