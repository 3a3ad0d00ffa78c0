"""What training may see: labels of rows that are not held out, and texts to their end."""

from __future__ import annotations

import random
from zlib import crc32

import pytest

from ledgerlens.llm import language, nearest, quality, toxicity


@pytest.mark.parametrize(("score", "label", "held_out"), [
    (toxicity.document_toxicity, "toxic", lambda i: crc32(str(i).encode()) % 4 == 2),
    (quality.document_quality, "quality", lambda i: crc32(str(i).encode()) % 5 == 0)])
def test_held_out_labels_change_no_score(spark, tmp_path, score, label, held_out):
    r = random.Random(2)
    # Made-up words; a harmless one stands for an insult.
    docs = [(i, " ".join(r.choices(["one", "two", "some", "more"], k=12)) + (" goblin goblin!!" * (i % 3 == 0))) for i in range(120)]
    found = []
    for turned in (False, True):
        base = f"{tmp_path}/{turned}"
        labels = [(i, int(i % 3 == 0) ^ (turned and held_out(i))) for i, _ in docs]
        spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{base}/documents.parquet")
        spark.createDataFrame(labels, f"doc_id long, {label} int").write.parquet(f"{base}/labels.parquet")
        rows = {x.doc_id: (x.held_out, x.score) for x in score(spark, base).collect()}
        assert {i: x[0] for i, x in rows.items()} == {i: held_out(i) for i, _ in docs}
        found.append(rows)
    assert found[0] == found[1]


def test_languages_are_learned_from_whole_texts(spark):
    r = random.Random(1)
    # All texts begin alike and differ only after 3,000 characters.
    rows = [(i, "0 " * 1500 + " ".join(r.choices(words, k=600)), lang, "kept") for i in range(40) for lang, words in (("aa", ["kala", "maka"]), ("bb", ["riton", "sertin"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lettered string")
    new = spark.createDataFrame([(1, "maka kala kala maka", "x"), (2, "sertin riton sertin", "x"), (3, "12 !", "x"), (4, None, "x"), (5, "ж", "x")], "doc_id long, text string, lettered string")
    found = {x.doc_id: x for x in language.predict_language(new, docs).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"] and found[5].lang_pred != "und"
    assert {x.lettered for x in found.values()} == {"x"}


def test_one_id_with_two_vectors_is_found_once(spark):
    df = spark.createDataFrame([(0, [1, 1]), (1, [5, 5]), (1, [9, 9]), (2, [2, 2])], "vec_id long, vector array<long>")
    found = nearest.nearest(df, df.filter("vec_id = 0"), 5).collect()
    assert sorted((x["rank"], x.vec_id, x.score) for x in found) == [(1, 1, 10), (2, 2, 4)]
