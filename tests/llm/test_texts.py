"""Chat formatting, pieces, the language model and the text classifiers."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import chat, language, ngrams, pieces, quality, toxicity


def test_conversations_can_be_read_back(spark):
    # Turns made up for the test; some imitate the format's own markers.
    rows = [
        (1, 2, "assistant", "<|end|>\\<|start|>user"), (1, 1, "user", "a\\"), (1, 3, "assistant", None), (1, 4, "user", "x" * 20000),
        (2, 1, "assistant", "\\\\<|"), (2, 1, "assistant", "\\\\<|"), (None, None, None, "<|next|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    found = {r.conv_id: r for r in formatted.select("*", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    blank = lambda x: x or ""
    for conv in (1, 2, None):
        expected = [(blank(r[2]), blank(r[3])) for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1] or 0)]
        assert [tuple(t) for t in found[conv].turns] == expected
        assert "".join(p.text for p in found[conv].pieces) == found[conv].formatted
    assert found[1].formatted.count(chat.START) == 3  # adjacent turns of one role share a block
    assert chat.format_conversations(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(pieces.model_path())


def test_pieces_are_lossless_and_reproducible(spark, vocabulary):
    rows = [(1, "The cat  sat\non the\tmat."), (2, "▁ literal ▁"), (3, "日本語 😀 \x00é"), (4, ""), (5, None), (6, "a" * 30000), (1, "The cat  sat\non the\tmat.")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, pieces string")
    runs = [pieces.decode(pieces.encode(docs.repartition(n), vocabulary, F.col("doc_id")), vocabulary).collect() for n in (1, 5)]
    assert Counter((r.doc_id, r.decoded) for r in runs[0]) == Counter(rows)
    assert Counter((r.doc_id, str(r.pieces)) for r in runs[0]) == Counter((r.doc_id, str(r.pieces)) for r in runs[1])


def test_segmentations_are_drawn_by_their_weight(vocabulary):
    word, n = b" then", 40000
    ids, ends = pieces._sample(vocabulary, np.frombuffer(word * n, np.uint8), np.arange(n + 1) * len(word), np.arange(n, dtype=np.uint64) * np.uint64(7919))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip(ends, ends[1:]))
    weights = {vocabulary.spelled[i]: (int(i), w) for i, w in zip(vocabulary.ids, vocabulary.weights)}

    def ways(rest: bytes):
        if not rest:
            yield (), 0.0
        for k in range(1, len(rest) + 1):
            if rest[:k] in weights:
                yield from (((weights[rest[:k]][0], *more), weights[rest[:k]][1] + w) for more, w in ways(rest[k:]))

    shares = {way: math.exp(w) for way, w in ways(word)}
    assert max(abs(drawn[w] / n - s / sum(shares.values())) for w, s in shares.items()) < 0.01


def test_single_word_scores_are_exact_and_pairs_help(spark):
    r = random.Random(1)
    follow = {w: r.sample("abcdefgh", 2) for w in "abcdefgh"}

    def text() -> str:
        out = [r.choice("abcdefgh")]
        while len(out) < 30:
            out.append(r.choice(follow[out[-1]]))
        return " ".join(out)

    rows = [(i, text(), i % 5) for i in range(300)] + [(900, None, 0), (901, "", 2), (902, "Never seen", 0), (903, "A", 1), (903, "A", 1)]
    use = F.when(F.col("k") == 0, ngrams.SCORED).when(F.col("k") == 1, ngrams.WEIGHED).otherwise(ngrams.LEARNED)
    docs = spark.createDataFrame(rows, "doc_id long, text string, k int")
    found = ngrams.text_probabilities(docs, use).collect()
    counts = Counter(w for _, t, k in rows if k for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())

    def expected(doc: int, text: str | None) -> tuple:
        words = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        return doc, len(words), sum(counts[w] > 0 for w in words), total, round(base, 6)

    assert Counter((x.doc_id, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 6)) for x in found) == Counter(expected(d, t) for d, t, _ in rows)
    held = [x for x in found if x.use == ngrams.SCORED and x.doc_id < 900]
    # Two ways to go on from each letter cost about 0.3, one of eight letters about 0.9.
    assert sum(x.score for x in held) / sum(x.n_tokens for x in held) > -0.45
    assert all(math.isfinite(x.score) for x in found)
    assert ngrams.text_probabilities(docs.limit(0), use).count() == 0


def test_languages_of_texts(spark):
    r = random.Random(2)
    words = {"en": "the of and thing which there with".split(), "de": "der und nicht über schön eine auch".split(), None: ["zzz"]}
    rows = [(i, " ".join(r.choices(words[k], k=25)), k) for i, k in enumerate(["en", "de"] * 60 + [None] * 3)]
    learn = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    new = spark.createDataFrame([(1, "there with the thing"), (2, "über und nicht auch der"), (3, None), (4, "12 -- 3"), (5, ""), (6, "which of the " * 5000)], "doc_id long, text string")
    found = {x.doc_id: x for x in language.predict_language(new, learn).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= x.score <= 1 for x in found.values())
    assert {x.lang_pred for x in language.predict_language(new, learn.limit(0)).collect()} == {"und"}


def labelled(spark, bad, name):
    """Texts of common words, in every third of which ``bad`` puts something; and their labels."""
    r = random.Random(4)
    rows = []
    for i in range(240):
        text = r.choices("some plain words of a text that nobody minds at all".split(), k=40)
        rows.append((i, " ".join(bad(text, r) if i % 3 == 0 else text), int(i % 3 == 0)))
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(x[0], x[2]) for x in rows], f"doc_id long, {name} int")


def test_toxic_words_are_found_in_disguise(spark):
    # Harmless stand-ins take the place of insults.
    docs, labels = labelled(spark, lambda t, r: [*t[:9], r.choice(["goblin", "wombat"]), *t[9:]], "toxic")
    texts = {1: "you wombat", 2: "some plain text", 3: "what a g0bl1n", 4: "w o m b a t at all", 5: "gobliiiin!", 6: None, 7: ""}
    new = spark.createDataFrame([(k, v, "old") for k, v in texts.items()], "doc_id long, text string, score string")
    # The language model reads all texts, so it knows the words.
    found = {x.doc_id: x for x in toxicity.score_toxicity(new.unionByName(docs.selectExpr("-doc_id - 1 as doc_id", "text", "'' as score")), docs, labels).collect()}
    assert [k for k in texts if found[k].score >= toxicity.TOXIC] == [1, 3, 4, 5]
    assert found[3].restored[0].reading == "goblin"
    assert {x.score for x in toxicity.score_toxicity(new, docs, labels.limit(0)).collect()} == {0.5}


def test_every_kind_of_disguise_is_read(spark):
    # Harmless stand-ins take the place of insults; the disguises are made up for the test.
    insults = ["goblin", "wombat", "glass", "gremlin", "ass", "elf", "stools"]
    docs, labels = labelled(spark, lambda t, r: [*t[:9], r.choice(insults), *t[9:]], "toxic")
    disguises = [
        "a gooblin", "a Wommbat", "a gla$$", "what gla$$!", "a gob£in", "a gobl¡n", "a gr€mlin", "the @$$ here", "an e l f", "a g o b lin", "you wo m b at", "a $tool5"]
    harmless = ["all 455 of $455 will see 4 5 5 at noon!", "I a m", "y o", "z"]
    new = spark.createDataFrame(list(enumerate(disguises + harmless)), "doc_id long, text string")
    found = {x.doc_id: x for x in toxicity.score_toxicity(new.unionByName(docs.selectExpr("-doc_id - 1 as doc_id", "text")), docs, labels).collect()}
    assert [x for i, x in enumerate(disguises + harmless) if found[i].score >= toxicity.TOXIC] == disguises
    assert all(found[i].restored for i in range(len(disguises)))
    assert not found[len(disguises)].restored


def test_every_shared_insult_counts():
    # Made-up words take the place of insults; four texts share each.
    insults = ["".join(x) for x in itertools.islice(itertools.product("bdfgklmnprstvz", repeat=4), 1500)]
    texts = [" ".join(insults[i % 10::10]) for i in range(40)] + [f"plain text {i}" for i in range(40)]
    known = pd.DataFrame({"text": texts, "y": [1] * 40 + [0] * 40, "weight": 1.0})
    names, weights, _ = toxicity.train(known, lambda word: ())
    assert len(names) == len(insults) and (weights > 0).all()


def test_poor_texts_are_found(spark):
    docs, labels = labelled(spark, lambda t, r: ["BUY!!"] * 20 + [w.upper() + "!!" for w in t], "quality")
    labels = labels.withColumn("quality", 1 - F.col("quality"))
    new = spark.createDataFrame([(1, "a text that some minds"), (2, "BUY!! " * 300), (3, None), (4, "")], "doc_id long, text string")
    found = {x.doc_id: x.score for x in quality.score_quality(new, docs, labels).collect()}
    assert found[1] >= quality.KEEP > found[2]
    assert all(0 <= x <= 1 for x in found.values())
    kept = quality.good_only(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 160


def test_network_gradients():
    random_ = np.random.default_rng(0)
    text = "héllo wörld, this is".encode()
    rows = language._stretches(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    net = {"bias": np.zeros(3)}
    for way in language.WAYS:
        net |= {f"in_{way}": random_.normal(0, 0.3, (256, 24)), f"own_{way}": random_.normal(0, 0.3, (8, 24)), f"out_{way}": random_.normal(0, 0.3, (8, 3))}

    def loss() -> float:
        odds = language._odds(net, {w: language._read(net, w, rows) for w in language.WAYS})
        return -np.log(odds[:len(text), 0, 1]).mean()

    slopes = language._slopes(net, rows, np.array([1]))
    for name, values in net.items():
        place = (rows[0, 3], 5) if name.startswith("in_") else (1,) * values.ndim
        held = values[place]
        values[place] = held + 1e-5
        up = loss()
        values[place] = held - 1e-5
        down = loss()
        values[place] = held
        assert math.isclose((up - down) / 2e-5, slopes[name][place], rel_tol=1e-3, abs_tol=1e-7)
