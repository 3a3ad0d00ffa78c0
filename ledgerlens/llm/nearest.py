"""Exact nearest vectors by inner product with vector-approximation files.

Every component is quantised into one of 256 cells, one byte each. Scanning these bytes
bounds every score from both sides; only vectors whose upper bound reaches the k-th best
lower bound stay candidates. Their exact vectors are then read, best bounds first, until
the k-th exact score shows that no unread candidate can enter.

Vectors that are null or hold null or non-finite components take no part, nor do rows
without an id. Repeated rows count once; of several vectors with one id the smallest counts. Only vectors of equal length are compared. Ties go
to the smaller id. With k candidates or fewer all are returned; no rows give no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import written

#: Queries scanned together, and the fewest and most approximations in one block of a large table.
QUERY_BLOCK = 256
BLOCK, LARGE_BLOCK = 4096, 16384
#: Blocks stay small until there are so many of them to deal out.
DEALT_BLOCKS = 32
#: Exact vectors read first, as a multiple of k.
FIRST_READ = 4


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both tables hold ``vec_id`` and ``vector`` (array<long>); a query never finds its own id.
    Returns query_id, rank (from 1), vec_id and score (long).
    """
    # Of equal vectors only the k + 1 smallest ids can ever be among a query's results.
    same = Window.partitionBy("vector").orderBy("vec_id")
    vectors, queries = (rows.groupBy("vec_id").agg(F.min("vector").alias("vector")) for rows in (vectors, queries))
    vectors = written(vectors.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy"), "nearest_vectors")
    queries = written(queries, "nearest_queries")
    found = written(_scan(vectors, queries, k), "nearest_bounds")

    read = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("upper"), "vec_id"))
    ranked = found.withColumn("read", read)
    first = written(_exact(ranked.filter(F.col("read") <= FIRST_READ * k), vectors, queries), "nearest_first")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    sure = first.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k).select("query_id", F.col("score").alias("sure"))
    rest = ranked.filter(F.col("read") > FIRST_READ * k).join(sure, "query_id").filter("upper >= sure").drop("sure")
    scores = first.unionByName(_exact(rest, vectors, queries))
    return scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 best matches, among all embeddings, of every 50th embedding in whole 1/256 steps."""
    usable = "vec_id is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def _exact(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Exact scores of candidate pairs."""
    product = F.aggregate(F.zip_with("query", "vector", lambda a, b: a * b), F.lit(0).cast("long"), lambda total, x: total + x)
    return (
        pairs.select("query_id", "vec_id", "length")
        .join(queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query")), "query_id")
        .join(vectors, "vec_id")
        .filter((F.size("query") == F.col("length")) & (F.size("vector") == F.col("length")))
        .select("query_id", "vec_id", product.alias("score"))
    )


def _scan(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Candidates of each query and the upper bounds of their scores: query_id, vec_id, length, upper."""
    length = F.size("vector").alias("length")
    spans = vectors.select(length, F.posexplode("vector").alias("at", "x")).groupBy("length", "at").agg(F.min("x").alias("low"), F.max("x").alias("high"))
    cells = spans.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("at", "low", "high"))).alias("cells"))
    # One row of cell borders per vector length, joined to every block of that length.
    block = lambda size: F.floor(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) / F.lit((1 << 40) / size))
    n, m = vectors.count(), queries.count()
    blocks = max(1, min(-(-n // BLOCK), DEALT_BLOCKS), -(-n // LARGE_BLOCK))
    groups = max(1, -(-m // QUERY_BLOCK))

    def approximate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        borders = rows["cells"].iloc[0]
        low = np.array([c["low"] for c in borders], float)
        step = np.maximum((np.array([c["high"] for c in borders], float) - low) / 255, 1e-300)
        codes = np.clip(np.rint((np.stack(rows["vector"].to_numpy()).reshape(len(rows), -1) - low) / step), 0, 255).astype(np.uint8)
        return pd.DataFrame({"length": [key[0]], "block": [key[1]], "ids": [rows["vec_id"].to_numpy()], "codes": [codes.tobytes()], "low": [low], "step": [step]})

    files = vectors.withColumn("length", length).join(F.broadcast(cells), "length").groupBy("length", block(blocks).alias("block")).applyInPandas(
        approximate, "length int, block long, ids array<long>, codes binary, low array<double>, step array<double>")
    asked = queries.withColumn("length", length).groupBy("length", block(groups).alias("group")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    # Every group of queries goes to every block, so that work is dealt by block. All these copies
    # together are far larger than the queries' file, so they must never be sent out as one table.
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    tiles = written(files, "nearest_cells").join(asked.hint("merge"), ["length", "block"])

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples():
                ids, size = np.asarray(tile.ids), tile.length
                centre = np.frombuffer(tile.codes, np.uint8).reshape(len(ids), size) * np.asarray(tile.step) + np.asarray(tile.low)
                names = np.array([q["vec_id"] for q in tile.queries])
                asked = np.array([q["vector"] for q in tile.queries], float).reshape(len(names), size)
                score = asked @ centre.T
                # Half a cell in each component, and what adding floating-point numbers may lose.
                slack = np.abs(asked) @ np.asarray(tile.step) * 0.5 + 1 + 1e-9 * np.abs(score).max(initial=0)
                score[names[:, None] == ids[None, :]] = -np.inf
                least = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(names), -np.inf)
                q, v = np.nonzero((score + 2 * slack[:, None] >= least[:, None]) & (score > -np.inf))
                yield pd.DataFrame({"query_id": names[q], "vec_id": ids[v], "length": size, "lower": score[q, v] - slack[q], "upper": score[q, v] + slack[q]})

    found = tiles.mapInPandas(bounds, "query_id long, vec_id long, length int, lower double, upper double")
    # Over all blocks together, a candidate must reach the k-th best lower bound.
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("lower")))
    found = written(found, "nearest_tiles")
    least = found.withColumn("rank", rank).filter(F.col("rank") == k).select("query_id", F.col("lower").alias("least"))
    return found.join(least, "query_id", "left").filter("least is null or upper >= least").select("query_id", "vec_id", "length", "upper")
