"""Vector codes against comparing every vector with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm.codebooks import assign, cover_tree, embedding_codes, encode_vectors


def plain_lloyd(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    codes, error, books = [], 0, []
    for own in np.array_split(np.arange(vectors.shape[1]), parts):
        x = vectors[:, own]
        book = x[:entries].copy()
        for step in range(rounds + 1):
            apart = ((x[:, None] - book) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            if step < rounds:
                for k in set(nearest.tolist()):
                    book[k] = x[nearest == k].sum(axis=0) // (nearest == k).sum()
        codes.append(nearest)
        error = error + apart.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), error, books


def some_vectors(n: int, size: int) -> np.ndarray:
    r = np.random.default_rng(4)
    x = r.integers(-300, 300, (12, size))[r.integers(0, 12, n)] + r.integers(-9, 10, (n, size))
    x[5:60] = x[5]  # many equal vectors, among them the first entries
    return x


def test_every_node_covers_its_points():
    points = some_vectors(500, 6)
    tree = cover_tree(points)
    ordered = points[tree["order"]]
    assert sorted(tree["order"]) == list(range(500))
    for low, high, centre, reach in zip(tree["begin"], tree["end"], tree["centre"], tree["reach"]):
        assert low <= centre < high
        assert np.sqrt(((ordered[low:high] - ordered[centre]) ** 2).sum(axis=1)).max() == reach
    book = points[:40]
    begin, end, entry = assign(tree, ordered, book)
    assert (end - begin).sum() == 500 and len(begin) < 500
    found = np.repeat(entry, end - begin)[np.argsort(np.concatenate([np.arange(a, b) for a, b in zip(begin, end)]))]
    assert (found == ((ordered[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)).all()


@pytest.mark.parametrize("n, size, entries", [(900, 12, 40), (7, 10, 16)])
def test_codes_equal_a_plain_search(spark, n, size, entries):
    vectors = some_vectors(n, size)
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(vectors)] + [(n, None, "null"), (n + 1, [None] * size, "null"), (n + 2, [1], "short"), (None, [1] * size, "no id")]
    coded, books = encode_vectors(spark.createDataFrame(rows, "vec_id long, vector array<long>, rows string").repartition(3), 4, entries, 3)
    codes, error, expected = plain_lloyd(vectors, 4, entries, 3)
    assert all((a == b).all() for a, b in zip(books, expected))
    found = {r.vec_id: r for r in coded.collect()}
    assert set(found) == set(range(n)) and all(r.rows == "mine" for r in found.values())
    assert all(found[i].codes == codes[i].tolist() and found[i].error == error[i] for i in range(n))


def test_no_vectors(spark):
    coded, books = encode_vectors(spark.createDataFrame([], "vec_id long, vector array<long>"))
    assert coded.count() == 0 and books == []


def test_embeddings_with_odd_values(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5, 0.1, 0.0], 3), (2, [0.25] * 4, None), (3, [nan, 0.0, 0.0, 0.0], 3), (4, [inf] * 4, 3), (5, None, 3), (6, [0.25] * 4, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in embedding_codes(spark, str(tmp_path)).collect()}
    assert {k: (r.code, r.error, r.label_error) for k, r in found.items()} == {1: ("00000000", 0, 0), 2: ("01010101", 0, 0), 6: ("01010101", 0, 0)}
