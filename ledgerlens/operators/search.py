"""Search operators: exact vector nearest neighbours, keyword reranking and
name suggestions.

Exact nearest-neighbour search compares every query with every document of
its group, so its cost is inherently quadratic in the group size. The work is
cut into tiles of at most ``tile_rows`` queries by ``tile_rows`` documents:
each tile is one pandas group that computes its distances with matrix
products over blocks of queries and keeps only the best ``k`` per query, so
no task ever holds a whole group and no per-pair row is ever materialised.
Every vector is shipped once per tile row or column of its group, so larger
tiles mean less data moved. A final window per query merges
the tile winners.
"""

from __future__ import annotations

import zlib

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import written

_TILE_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("vec_id", T.LongType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def _usable_vectors(df: DataFrame, id_col: str, vec_col: str, group_col: str) -> DataFrame:
    """Rows whose vector is present, non-empty, free of NULL elements and of non-zero norm."""
    v = F.col(vec_col)
    norm2 = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return (
        df.select(
            F.col(id_col).alias("_id"),
            F.col(group_col).alias("_grp"),
            v.alias("_vec"),
        )
        .filter(
            F.col("_vec").isNotNull()
            & (F.size("_vec") > 0)
            & ~F.exists("_vec", lambda x: x.isNull())
            & F.col("_grp").isNotNull()
        )
        .withColumn("_dim", F.size("_vec"))
        .filter(norm2 > 0)
    )


def _block_topk(dist: np.ndarray, did: np.ndarray, k: int):
    """Per row of ``dist``: indices of the ``k`` smallest finite distances,
    ties broken by the smaller document id, in rank order."""
    kk = min(k, dist.shape[1])
    part = np.argpartition(dist, kk - 1, axis=1)[:, :kk]
    kth = np.take_along_axis(dist, part, axis=1).max(axis=1)
    tied = (dist <= kth[:, None]).sum(axis=1) > kk
    order = np.lexsort((did[part], np.take_along_axis(dist, part, axis=1)), axis=-1)
    best = np.take_along_axis(part, order, axis=1)
    out = []
    for i in range(dist.shape[0]):
        idx = best[i]
        if tied[i]:
            # More documents share the k-th distance than fit: take the
            # smallest ids among them.
            cand = np.nonzero(dist[i] <= kth[i])[0]
            idx = cand[np.lexsort((did[cand], dist[i][cand]))][:kk]
        out.append(idx[np.isfinite(dist[i][idx])])
    return out


def _tile_topk(k: int, block_rows: int = 1024):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["_role"] == "q"]
        d = pdf[pdf["_role"] == "d"]
        if q.empty or d.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "distance": []})
        dm = np.vstack(d["_vec"].to_numpy()).astype(np.float64)
        dm /= np.linalg.norm(dm, axis=1, keepdims=True)
        did = d["_id"].to_numpy()
        qid_all = q["_id"].to_numpy()
        qvec = q["_vec"].to_numpy()
        out_q, out_d, out_v = [], [], []
        # Queries are taken in blocks, so memory is block_rows x documents.
        for start in range(0, len(qid_all), block_rows):
            qid = qid_all[start : start + block_rows]
            qm = np.vstack(qvec[start : start + block_rows]).astype(np.float64)
            qm /= np.linalg.norm(qm, axis=1, keepdims=True)
            dist = 1.0 - qm @ dm.T
            dist[qid[:, None] == did[None, :]] = np.inf
            for i, idx in enumerate(_block_topk(dist, did, k)):
                out_q.append(np.full(len(idx), qid[i]))
                out_d.append(did[idx])
                out_v.append(dist[i][idx])
        return pd.DataFrame(
            {
                "query_id": np.concatenate(out_q).astype("int64"),
                "vec_id": np.concatenate(out_d).astype("int64"),
                "distance": np.concatenate(out_v),
            }
        )

    return run


def vector_topk(
    vectors: DataFrame,
    id_col: str,
    vec_col: str,
    group_col: str,
    dim: int,
    k: int = 5,
    tile_rows: int = 8192,
) -> DataFrame:
    """Exact ``k`` nearest neighbours of every vector among the others of its group.

    Distance is ``1 - cosine similarity``; a query never matches rows with its
    own id. Vectors that are NULL, contain NULL elements, have zero norm or
    have another length than ``dim`` are skipped as queries and as documents. Ties go to the smaller document id.
    Returns ``query_id, vec_id, distance, rank``.
    """
    usable = _usable_vectors(vectors, id_col, vec_col, group_col)
    usable = usable.filter(F.col("_dim") == F.lit(dim))
    # Number of query (and document) chunks per group and vector length; one
    # row per group, joined back (adaptive execution broadcasts it when small).
    chunks = (
        usable.groupBy("_grp", "_dim")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_chunks", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(tile_rows))))
        .select("_grp", "_dim", "_chunks")
    )
    base = usable.join(chunks, ["_grp", "_dim"]).withColumn(
        "_chunk", F.pmod(F.xxhash64("_id"), F.col("_chunks").cast("long"))
    )
    fan = F.explode(F.sequence(F.lit(0), (F.col("_chunks") - 1).cast("int")))
    queries = base.select(
        "_grp", "_dim", F.col("_chunk").alias("_qc"), fan.alias("_dc"),
        F.lit("q").alias("_role"), "_id", "_vec",
    )
    docs = base.select(
        "_grp", "_dim", fan.alias("_qc"), F.col("_chunk").alias("_dc"),
        F.lit("d").alias("_role"), "_id", "_vec",
    )
    tiles = (
        queries.unionByName(docs)
        .groupBy("_grp", "_dim", "_qc", "_dc")
        .applyInPandas(_tile_topk(k), _TILE_SCHEMA)
    )
    w = Window.partitionBy("query_id").orderBy(F.col("distance"), F.col("vec_id"))
    return (
        tiles.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


#: Hits of one document whose query words are looked up at a time, at most about.
BLOCK_HITS = 500

_WORDS_SCHEMA = T.StructType(
    [T.StructField("query_id", T.LongType()), T.StructField("_words", T.BinaryType())]
)
_FOUND_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("vec_id", T.LongType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("found", T.IntegerType()),
    ]
)


def _query_words(min_word_len: int):
    """The long words of each query text, packed: they travel once per hit."""

    def run(batches):
        for pdf in batches:
            words = [
                zlib.compress("\n".join(sorted({w for w in t.lower().split() if len(w) >= min_word_len})).encode())
                if isinstance(t, str) else None
                for t in pdf["_query_text"]
            ]
            yield pd.DataFrame({"query_id": pdf["query_id"].astype("int64"), "_words": words})

    return run


def _count_found(pairs: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
    """Per (query, hit) pair of a block of one document's hits: how many query words occur in it."""
    if pairs.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "distance": [], "found": []})
    text = next((t for t in docs["_hit_text"] if isinstance(t, str)), "") if not docs.empty else ""
    words = [zlib.decompress(ws).decode().split("\n") if ws is not None else [] for ws in pairs["_words"]]
    vocabulary = {w for ws in words for w in ws if w}
    found: set[str] = set()
    if vocabulary and text:
        automaton = ahocorasick.Automaton()
        for w in vocabulary:
            automaton.add_word(w, w)
        automaton.make_automaton()
        found = {w for _, w in automaton.iter(text.lower())}
    counts = [sum(w in found for w in ws) for ws in words]
    return pd.DataFrame(
        {
            "query_id": pairs["query_id"].astype("int64"),
            "vec_id": pairs["vec_id"].astype("int64"),
            "distance": pairs["distance"].astype("float64"),
            "found": np.asarray(counts, dtype="int32"),
        }
    )


def keyword_penalty_rerank(
    hits: DataFrame,
    query_texts: DataFrame,
    hit_texts: DataFrame,
    penalty: float = 0.15,
    min_word_len: int = 4,
    keep: int = 5,
) -> DataFrame:
    """Rerank hits by subtracting ``penalty`` per long query word found in the hit.

    ``hits`` has ``query_id, vec_id, distance``; ``query_texts`` has
    ``query_id, _query_text``; ``hit_texts`` has ``vec_id, _hit_text``. Query
    words are the distinct lower-cased whitespace-separated words of the
    query text with at least ``min_word_len`` characters; a word counts when
    it occurs as a case-insensitive substring of the hit text.

    Query words are computed once per query. Hits are then grouped by hit
    document (cogrouped with that document's text), and the text is scanned by an
    Aho-Corasick automaton over the words of the queries that hit it. A document
    with more than ``BLOCK_HITS`` hits has them dealt into blocks by a hash of
    the query, each with a copy of the text, so no group holds the words of
    all queries that share a hit. Keeps ``keep`` rows per query by
    ascending score, ties by ``vec_id``.
    """
    # Hits are read several times; finding them again each time would cost far more.
    hits = written(hits.select("query_id", "vec_id", "distance"), "rerank_hits")
    # Few documents have so many hits: at most one per BLOCK_HITS hits.
    often = F.broadcast(
        hits.groupBy("vec_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_HITS)).alias("_blocks")).filter(F.col("_blocks") > 1)
    )
    blocks = F.coalesce("_blocks", F.lit(1))
    words = (
        query_texts.join(hits.select("query_id").distinct(), "query_id", "left_semi")
        .mapInPandas(_query_words(min_word_len), _WORDS_SCHEMA)
    )
    pairs = (
        hits.join(often, "vec_id", "left")
        .select("query_id", "vec_id", "distance", F.pmod(F.xxhash64("query_id"), blocks).alias("_block"))
        .join(words, "query_id", "left")
    )
    texts = (
        hit_texts.join(hits.select("vec_id").distinct(), "vec_id", "left_semi").join(often, "vec_id", "left")
        .select("vec_id", "_hit_text", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("_block"))
    )
    key = ["vec_id", "_block"]
    counted = pairs.groupBy(*key).cogroup(texts.groupBy(*key)).applyInPandas(_count_found, _FOUND_SCHEMA)
    scored = counted.withColumn("score", F.col("distance") - F.lit(penalty) * F.col("found"))
    w = Window.partitionBy("query_id").orderBy(F.col("score"), F.col("vec_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= keep)
        .select("query_id", "vec_id", "score", "rank")
    )


def similar_names(
    unknown: DataFrame,
    known: DataFrame,
    name_col: str = "name",
    min_similarity: float = 0.5,
    keep: int = 3,
) -> DataFrame:
    """Up to ``keep`` known names most similar to each unknown name.

    Similarity is ``1 - edit distance / max length`` on upper-cased names.
    Since the edit distance is at least the length difference, a pair can only
    reach ``min_similarity`` when the shorter name is at least
    ``min_similarity`` times the longer one; candidates are therefore joined on
    length blocks instead of all pairs. Returns ``unknown, suggestion,
    similarity, rank`` (highest similarity first, ties by name).
    """
    u = unknown.select(F.col(name_col).alias("unknown")).filter(
        F.col("unknown").isNotNull() & (F.length("unknown") > 0)
    ).distinct()
    kn = known.select(F.col(name_col).alias("suggestion")).filter(
        F.col("suggestion").isNotNull() & (F.length("suggestion") > 0)
    ).distinct()
    u = u.withColumn("_len", F.length("unknown"))
    kn = kn.withColumn("_klen", F.length("suggestion"))
    # Length window a known name may fall in: [ceil(m*L), floor(L/m)].
    lo = F.ceil(F.col("_len") * F.lit(min_similarity)).cast("int")
    hi = F.floor(F.col("_len") / F.lit(min_similarity)).cast("int")
    u = u.withColumn("_klen", F.explode(F.sequence(F.greatest(lo, F.lit(1)), hi)))
    pairs = u.join(kn, "_klen")
    sim = F.lit(1.0) - F.levenshtein(F.upper("unknown"), F.upper("suggestion")).cast("double") / F.greatest(
        F.col("_len"), F.col("_klen")
    ).cast("double")
    scored = pairs.withColumn("similarity", sim).filter(F.col("similarity") >= min_similarity)
    w = Window.partitionBy("unknown").orderBy(F.col("similarity").desc(), F.col("suggestion"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= keep)
        .select("unknown", "suggestion", "similarity", "rank")
    )
