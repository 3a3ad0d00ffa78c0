"""Shards, near duplicates, benchmark passages and nearest vectors, against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import decontaminate, jaccard, minhash, nearest, shards
from ledgerlens.llm.components import components


def some_words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices("abcdeé", k=4)) for _ in range(n)]


@pytest.mark.parametrize("rows", [
    [(i, i // 3) for i in range(200)],  # many small groups
    [(i, 0 if i < 90 else i) for i in range(250)],  # one group larger than a shard
    [(1, 5)] * 40 + [(2, None)] * 7,  # repeated rows and missing links
])
def test_shards_are_even_and_keep_links(spark, rows):
    df = spark.createDataFrame([(a, b, "mine") for a, b in rows], "doc_id long, link long, row string")
    found = shards.assign_shards(df, shards=4).collect()
    assert Counter((r.doc_id, r.link) for r in found) == Counter(rows)
    slots, groups = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        groups[r.link].add(r.shard)
        assert r.row == "mine"
    sizes = [len(slots[s]) for s in range(4)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    most = Counter(link for _, link in rows if link is not None)
    # A group may be cut where a shard is full: once where it leaves, once where it arrives.
    needed = {link: -(-n // max(sizes)) for link, n in most.items()}
    assert sum(len(groups[link]) - n for link, n in needed.items()) <= 6


def test_shards_of_nothing(spark):
    assert shards.assign_shards(spark.createDataFrame([], "link long")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def similar_texts() -> list[tuple[int | None, str | None]]:
    r, texts = random.Random(3), []
    for family in range(12):
        base = some_words(family, r.choice([5, 30, 120]))
        for _ in range(8):
            copy = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 4])):
                copy[r.randrange(len(copy))] = r.choice(["new", "other", "word"])
            texts.append(" ".join(copy[:r.choice([len(copy), len(copy) - 1])]))
    return [(1000 - i, t) for i, t in enumerate(texts)] + [(5, None), (6, ""), (7, " \n"), (8, "one"), (9, "ONE"), (9, "ONE"), (3, "two words"), (4, "é" * 5000)]


def shingles(text: str | None, n: int) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize("method", [jaccard, minhash])
@pytest.mark.parametrize(("n", "percent"), [(5, 80), (4, 85), (1, 50)])
def test_near_duplicates_equal_brute_force(spark, method, n, percent):
    rows = similar_texts()
    sets = [shingles(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    expected = Counter((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = method.near_duplicates(docs, n, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component) for r in found) == expected


@pytest.mark.parametrize("blocks", [(256, 4096), (4, 6)])
def test_large_groups_of_near_copies_stay_together(spark, monkeypatch, blocks):
    monkeypatch.setattr(minhash, "FIRST_BLOCK", blocks[0])
    monkeypatch.setattr(minhash, "BLOCK", blocks[1])
    r, base = random.Random(8), some_words(1, 200)
    other = base[:90] + some_words(2, 110)  # shares a long passage, but is no near copy
    rows = []
    for i in range(120):
        copy = list(base if i % 3 else other)
        copy[r.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(copy), "mine"))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, signature string"), 4, 80).collect()
    assert {r.doc_id: r.component for r in found} == {i: min(i % 3, 1) for i in range(120)}


def test_no_documents_no_groups(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_of_each_group_keeps_columns_and_empty_texts(spark):
    rows = [(1, "a b c d e f g", "x"), (2, "a b c d e f g", "y"), (3, None, "z"), (4, "", "z"), (4, "", "z"), (5, "q r s", None), (5, "q r s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    kept = jaccard.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], rows[2], rows[3], rows[4], rows[5]])
    assert jaccard.one_of_each_group(docs.limit(0)).count() == 0


def test_benchmark_windows_of_all_lengths(spark):
    long = some_words(1, 14)
    docs = [(1, " ".join(["Start,", *long[2:13], "end"])), (2, " ".join(long[:9])), (3, "say Hello world; hello"), (4, None), (5, ""), (1, "hello"), (6, "x " * 3000 + "hello-WORLD")]
    items = [(10, " ".join(long)), (11, "hello world"), (12, None), (13, "..."), (11, "hello world"), (14, "hello")]
    found = decontaminate.benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.n_words): (sorted(map(tuple, r.spans)), r["items"]) for r in found.collect()}
    assert got == {
        (1, 13): ([(1, 10), (2, 10)], ["10"]), (2, 9): ([], []), (3, 4): ([(1, 1), (1, 2), (3, 1)], ["11", "14"]), (4, 0): ([], []), (5, 0): ([], []),
        (1, 1): ([(0, 1)], ["14"]), (6, 3002): ([(3000, 1), (3000, 2)], ["11", "14"])}


def test_benchmark_items_without_an_id_count(spark):
    text = "one passage that belongs to an item without any id"
    docs = spark.createDataFrame([(1, f"before {text} after"), (2, "something else")], "doc_id long, text string")
    items = spark.createDataFrame([(None, text), (7, "something of another kind")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.benchmark_hits(docs, items).collect()}
    assert [tuple(x) for x in found[1]["spans"]] == [(1, 10)] and found[1]["items"] == [] and found[2]["spans"] == []
    assert [r["doc_id"] for r in decontaminate.without_benchmark(docs, items).collect()] == [2]


def test_without_benchmark_keeps_clean_rows(spark):
    docs = spark.createDataFrame([(1, "the answer is here", 1), (1, "another text", 2), (None, None, 3)], "doc_id long, text string, items int")
    items = spark.createDataFrame([(1, "answer is")], "item_id long, text string")
    assert {r["items"] for r in decontaminate.without_benchmark(docs, items).collect()} == {2, 3}
    assert decontaminate.without_benchmark(docs, items.limit(0)).count() == 3


def test_nearest_equals_brute_force(spark):
    r = random.Random(5)
    rows = [(i, [r.randrange(-300, 300) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[50][1]) for i in range(20)] + [(400, [5, 6]), (450, [7, 8]), (500, []), (50, rows[50][1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {(x.query_id, x["rank"], x.vec_id, x.score) for x in nearest.nearest(df, df.filter("vec_id % 50 = 0"), 5).collect()}
    expected, distinct = set(), dict(rows)
    for q, v in distinct.items():
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in distinct.items() if i != q and len(w) == len(v))
            expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert found == expected
