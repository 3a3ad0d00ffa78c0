"""Vector search over the embedded document collection.

Every embedding is used as a query against the other embeddings carrying the
same label. ``vector_topk`` returns the exact nearest neighbours by cosine
distance; ``hybrid_rerank`` takes the ten nearest and pushes documents that
share long words with the query's own text up the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import search as S
from ledgerlens.sources.warehouse import read_table


# Components of an embedding; vectors of another length are left out.
EMBEDDING_LENGTH = 64


def vector_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five nearest same-label embeddings of every embedding, by cosine distance."""
    emb = read_table(spark, base_dir, "embeddings")
    return S.vector_topk(emb, "vec_id", "embedding", "label", EMBEDDING_LENGTH, k=5).select(
        "query_id", "vec_id", "distance", "rank"
    )


def hybrid_rerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest hits per query, reranked by shared long words, best five kept."""
    emb = read_table(spark, base_dir, "embeddings")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    hits = S.vector_topk(emb, "vec_id", "embedding", "label", EMBEDDING_LENGTH, k=10)
    hit_text = docs.select(F.col("doc_id").alias("vec_id"), F.col("text").alias("_hit_text"))
    query_text = docs.select(F.col("doc_id").alias("query_id"), F.col("text").alias("_query_text"))
    return S.keyword_penalty_rerank(hits, query_text, hit_text, penalty=0.15, min_word_len=4, keep=5)
