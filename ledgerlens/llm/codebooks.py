"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

The codebooks are fitted by Lloyd's method over all vectors. So that a round need not
compare every vector with every entry, each block of vectors is kept as cover trees, one
per part: a node has a centre, the reach of its vectors around it, and children with half
the reach. If the centre's nearest entry is nearer than any other by more than twice the
reach, the triangle inequality gives the whole subtree to it, and running sums over the
tree's order add its vectors at once. Only nodes that stay ambiguous are opened, down to
exact comparisons of single vectors.

Components are whole numbers, so results do not depend on the order of work; they are exact
while squared distances stay below 2**53. Null vectors and vectors with null components take
no part, nor do vectors whose length differs from that of the smallest id. Repeated rows
count each. With fewer vectors than entries the codebooks are shorter; no rows give no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.words import slices
from ledgerlens.session import written

#: Vectors in one set of trees, and vectors of a node that are compared one by one.
BLOCK, LEAF = 4096, 8

Tree = dict[str, np.ndarray]


def cover_tree(points: np.ndarray) -> Tree:
    """Order ``points`` so that every node's points lie side by side, and describe the nodes.

    The centres of a node's children lie further apart than the children reach.
    """
    order = np.arange(len(points))
    begin, end, centre, reach, child, children = [0], [len(points)], [0], [], [], []
    node = 0
    while node < len(begin):
        low, high = begin[node], end[node]
        own = order[low:high]
        apart = np.sqrt(((points[own] - points[centre[node]]) ** 2).sum(axis=1, dtype=np.float64))
        reach.append(apart.max())
        child.append(len(begin))
        if reach[node] > 0 and len(own) > LEAF:
            group, heads, open_, near = np.zeros(len(own), np.int64), [centre[node]], np.arange(len(own)), apart
            while True:
                inside = near <= reach[node] / 2
                group[open_[inside]] = len(heads) - 1
                open_ = open_[~inside]
                if not len(open_):
                    break
                heads.append(own[open_[0]])
                near = np.sqrt(((points[own[open_]] - points[heads[-1]]) ** 2).sum(axis=1, dtype=np.float64))
            order[low:high] = own[np.argsort(group, kind="stable")]
            ends = low + np.cumsum(np.bincount(group, minlength=len(heads)))
            begin += [low, *ends[:-1].tolist()]
            end += ends.tolist()
            centre += heads
        children.append(len(begin) - child[node])
        node += 1
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return {"order": order, "begin": np.array(begin), "end": np.array(end), "centre": place[centre], "reach": np.array(reach), "child": np.array(child), "children": np.array(children)}


def _spans(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``first``."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def assign(tree: Tree, points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` for all points, which are in the tree's order: begin, end and entry of each stretch.

    The first of several equally near entries wins.
    """
    _, first = np.unique(book, axis=0, return_index=True)
    first.sort()
    entries = book[first].astype(np.float64)
    lengths = (entries**2).sum(axis=1)

    def squares(at: np.ndarray) -> np.ndarray:
        x = points[at].astype(np.float64)
        return (x**2).sum(axis=1)[:, None] - 2 * (x @ entries.T) + lengths

    found, open_ = [], np.zeros(1, np.int64)
    while len(open_):
        apart, reach = squares(tree["centre"][open_]), tree["reach"][open_]
        nearest = apart.argmin(axis=1)
        best = apart[np.arange(len(open_)), nearest]
        apart[np.arange(len(open_)), nearest] = np.inf
        sure = (reach == 0) | ((np.sqrt(best) + 2 * reach) * (1 + 1e-9) < np.sqrt(apart.min(axis=1)))
        found.append((tree["begin"][open_[sure]], tree["end"][open_[sure]], nearest[sure]))
        open_ = open_[~sure]
        last = open_[tree["children"][open_] == 0]
        single = _spans(tree["begin"][last], tree["end"][last] - tree["begin"][last])
        found.append((single, single + 1, squares(single).argmin(axis=1)))
        open_ = _spans(tree["child"][open_], tree["children"][open_])
    begin, end, entry = (np.concatenate(x) for x in zip(*found))
    return begin, end, first[entry]


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Fit codebooks to ``vectors`` (vec_id, vector as array<long>, and further columns) and encode every vector.

    The codebooks start with the vectors of the smallest ids. Returns the rows without
    ``vector`` but with ``codes`` (array<int>) and ``error``, the squared distance between the
    vector and its entries; and the codebooks.
    """
    vectors = vectors.filter("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    kept = [f for f in vectors.schema if f.name not in ("vector", "codes", "error")]
    result = StructType([*kept, *StructType.fromDDL("codes array<int>, error long").fields])
    start = [r.vector for r in vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    if not start:
        return vectors.sparkSession.createDataFrame([], result), []
    size = len(start[0])
    start = np.array([v for v in start if len(v) == size], np.int64)
    cuts = np.array_split(np.arange(size), parts)
    books = [start[:, own] for own in cuts]

    trees = written(_trees(vectors.filter(F.size("vector") == size), [f.name for f in kept], cuts), "vector_trees")
    for _ in range(rounds):
        books = _moved(trees, books)
    return written(_coded(trees, books, result), "vector_codes"), books


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings in steps of 1/1024, with their errors alone and per label."""
    usable = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").filter(usable).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    coded, books = encode_vectors(vectors)
    digest = sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


_NODES = ("order", "begin", "end", "centre", "child", "children")


def _trees(vectors: DataFrame, names: list[str], cuts: list[np.ndarray]) -> DataFrame:
    """One row per block of vectors: their other columns, and each part's points and tree."""
    kind = StructType([f for f in vectors.schema if f.name in names]).simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, BLOCK):
            block = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            built = []
            for own in cuts:
                points = np.ascontiguousarray(block[:, own])
                tree = cover_tree(points)
                built.append({"points": points[tree["order"]].tobytes(), "reach": tree["reach"], **{k: tree[k].astype(np.int32) for k in _NODES}})
            rows = pa.StructArray.from_arrays([batch[c] for c in names], names)
            arrays = {k: pa.list_(pa.int32()) for k in _NODES}
            of_part = pa.struct([("points", pa.binary()), ("reach", pa.list_(pa.float64())), *arrays.items()])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(rows)], rows), pa.array([built], pa.list_(of_part))], ["rows", "trees"])

    nodes = ", ".join(f"{k}: array<int>" for k in _NODES)
    return vectors.mapInArrow(build, f"rows array<{kind}>, trees array<struct<points: binary, reach: array<double>, {nodes}>>")


def _read(trees: pa.Array, books: list[np.ndarray]) -> Iterator[tuple[Tree, np.ndarray, np.ndarray]]:
    """Tree, points and codebook of each part of one block."""
    for tree, book in zip(trees, books):
        nodes = {k: tree[k].values.to_numpy() for k in (*_NODES, "reach")}
        yield nodes, np.frombuffer(tree["points"].as_buffer(), np.int64).reshape(-1, book.shape[1]), book


def _moved(trees: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: every entry moves to the mean of its points, rounded down."""
    ends = np.cumsum([0, *[len(b) * (b.shape[1] + 1) for b in books]])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ends[-1], np.int64)
        for batch in batches:
            for block in batch["trees"]:
                for part, (tree, points, book) in enumerate(_read(block, books)):
                    begin, end, entry = assign(tree, points, book)
                    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
                    own = total[ends[part]:ends[part + 1]].reshape(len(book), -1)
                    np.add.at(own, entry, np.column_stack([sums[end] - sums[begin], end - begin]))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["at", "total"])

    total = np.zeros(ends[-1], np.int64)
    for row in trees.select("trees").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).collect():
        total[row.at] = row.total
    out = []
    for part, book in enumerate(books):
        own = total[ends[part]:ends[part + 1]].reshape(len(book), -1)
        out.append(np.where(own[:, -1:] > 0, own[:, :-1] // np.maximum(own[:, -1:], 1), book))
    return out


def _coded(trees: DataFrame, books: list[np.ndarray], result: StructType) -> DataFrame:
    """All rows with the codes of their parts and their error."""
    names = [f.name for f in result][:-2]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in zip(batch["rows"], batch["trees"]):
                rows = rows.values
                codes, error = np.empty((len(rows), len(books)), np.int32), np.zeros(len(rows), np.int64)
                for part, (tree, points, book) in enumerate(_read(block, books)):
                    begin, end, entry = assign(tree, points, book)
                    found = np.empty(len(points), np.int32)
                    found[_spans(begin, end - begin)] = np.repeat(entry, end - begin)
                    codes[tree["order"], part] = found
                    error[tree["order"]] += ((points - book[found]) ** 2).sum(axis=1)
                held = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(books), codes.ravel())
                yield pa.RecordBatch.from_arrays([*[rows.field(c) for c in names], held, pa.array(error)], [*names, "codes", "error"])

    return trees.mapInArrow(code, result)
