"""Divergence of sources against a plain count of every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ledgerlens.llm.divergence import source_divergence

SCHEMA = "text string, lang string, source string, item string"


def by_hand(rows: list[tuple], least_docs: int, top: int) -> set[tuple]:
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall("[^\x00-\x60\x7b-\x7f]+", lowered)
        docs[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {s: c for (x, s), c in counts.items() if x == lang}

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), "pair") for o in own if o != s]
            terms = [(q[t] - p[s][t], t.encode(), "term") for t in kept if own[s][t] and p[s][t] > q[t]]
            for ranked in (sorted(pairs), sorted(terms)[:top]):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item, part) in enumerate(ranked, 1)}
    return out


def test_divergence_matches_a_plain_count(spark):
    r = random.Random(5)
    words = ["one", "One,", "one-two", "(two)", "zwölf", "ÄÖ", "x1y", "42", "the", "The.", "a/b/a", "rare", "naïve;", "日本"]
    rows = [(" ".join(r.choices(words[:r.randrange(3, 15)], k=r.randrange(0, 30))), r.choice(["en", "de"]), r.choice("pqrs"), "clashes") for _ in range(150)]
    rows += [(None, "en", "only null", None), ("", None, None, None), ("12 34\n\t", "fr", "p", None), ("one", "fr", "q", None), rows[0], rows[0]]
    rows += [("one-two " * 40_000 + "x" * 3_000_000, "en", "p", None)]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), 60, 4).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == by_hand(rows, 60, 4)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
