"""Toxic texts, also where their words are disguised.

Words written with look-alike characters, stretched letters or gaps between letters are
restored by a noisy-channel model: every character may stand for itself, for a look-alike,
for a repetition or for nothing, and the cheapest reading under a character language model
wins (Viterbi search). The language model counts letter triples of all texts. The restored
texts are then scored by the words and word beginnings that labelled toxic texts share.
Plain numbers and prices stand for themselves.

Null and empty texts are scored like texts without any such word. Repeated rows are scored
one by one. Without labels every score is 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.training import Adam, fitted, kept_rows, labelled_texts, remainder, scored, sigmoid
from ledgerlens.llm.words import BY_PUNCTUATION, BY_SPACE, slices, text_bytes, text_groups, words

#: Labelled texts of each kind that training uses, at most about.
TEXTS = 2000
#: Lengths in bytes of the word beginnings that count beside whole words.
STEMS = (4, 5, 6)
#: Toxic texts that must share a word or beginning that the score uses; with few toxic texts, an eighth of them.
SHARED_BY = 4
#: Scores from this mark on reject a text.
TOXIC = 0.3
#: Single letters in a row that always count as one word with gaps; fewer do if their reading is a scored term.
GAPPED = 4

#: Characters that stand for letters that look alike.
LOOK_ALIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
#: Look-alikes that are no punctuation, so that they hardly stand in a word for nothing.
SOLID = frozenset(LOOK_ALIKE) - set("!|+(¡")
#: Numbers, also with gaps, a currency sign or punctuation.
NUMBER = re.compile(r"[($€£+]*\d[\d\s.,:;/%)+-]*[!?]*")
#: Costs, as negative natural logarithms, of a look-alike, a repetition, a dropped character and a word's end at a gap.
ALIKE, AGAIN, DROP, BREAK = 1.0, 0.7, 2.5, 2.0
#: Letters of the language model: word border, a to z, and all others as one.
LETTERS = 28

_LETTER = np.zeros(256, np.int64)
_LETTER[65:91] = _LETTER[97:123] = np.arange(1, 27)
_LETTER[192:] = 27
_IS_LETTER = (_LETTER > 0) | (np.arange(256) >= 128)
_STANDS_FOR_LETTER = np.isin(np.arange(256), [ord(c) for c in LOOK_ALIKE if ord(c) < 128])
_LOOK_ALIKE_CODES = np.array([ord(c) for c in LOOK_ALIKE], np.uint32)


def letter_triples(docs: DataFrame) -> np.ndarray:
    """Cost of each letter after two others, counted over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            for low, high in text_groups(np.diff(offsets), 1 << 20):
                part = data[offsets[low]:offsets[high]]
                codes = _LETTER[part[(part < 128) | (part >= 192)]]
                # Two borders between words, so that a word's first letter has no other word before it.
                codes = np.concatenate([[0, 0], np.repeat(codes, 1 + (codes == 0)), [0]])
                total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=LETTERS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["triple", "n"])

    found = docs.select("text").mapInArrow(count, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(LETTERS**3, 0.5)
    counts[found["triple"].to_numpy(np.int64)] += found["n"].to_numpy(np.int64)
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def restore(written: str, costs: np.ndarray, drop: bool = True) -> str:
    """The cheapest reading of a disguised word, or of letters with spaces between them.

    Without ``drop``, each character in SOLID stands for a letter.
    """
    # A state is the last two letters; it keeps its cost and its letters, linked backwards.
    best, previous = {(0, 0): (0.0, None)}, ""
    for c in written:
        if c == " ":
            options = [("", 0.0), (" ", BREAK)]
        elif c.isalpha():
            options = [(c, 0.0), *([("", AGAIN)] if c == previous else [])]
        else:
            options = [(x, ALIKE) for x in LOOK_ALIKE.get(c, "")]
            if drop or c not in SOLID:
                options.append(("", DROP if c.isdigit() else ALIKE))
        reached: dict[tuple[int, int], tuple] = {}
        for (a, b), (cost, path) in best.items():
            for letter, extra in options:
                state, total, longer = (a, b), cost + extra, path
                if letter:
                    code = 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else 27
                    total += costs[a, b, code]
                    state, longer = (b, code) if code else (0, 0), (letter, path)
                if state not in reached or total < reached[state][0]:
                    reached[state] = (total, longer)
        best, previous = reached, c
    _, path = min(((cost + costs[a, b, 0], path) for (a, b), (cost, path) in best.items()), key=lambda x: x[0])
    out = []
    while path:
        out.append(path[0])
        path = path[1]
    return "".join(reversed(out))


def readings(written: str, costs: np.ndarray) -> tuple[str, ...]:
    """What a word may mean, if that is not what is written: the cheapest reading, and the one that drops no letter."""
    if NUMBER.fullmatch(written):
        return ()
    found = [restore(written, costs)]
    if not SOLID.isdisjoint(written):
        found.append(restore(written, costs, drop=False))
    return tuple(x for x in dict.fromkeys(found) if x != written)


def disguised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where disguised words may be: text, first byte, end, and whether ordinary spelling is ruled out."""
    begin, end, _ = words(data, offsets, BY_SPACE)
    if not len(begin):
        return begin, begin, begin, begin > 0
    text = np.searchsorted(offsets, begin, side="right") - 1
    letter = _IS_LETTER[data]
    starts = letter.copy()
    starts[1:] &= ~letter[:-1]
    starts[begin] = letter[begin]
    low = np.where((data >= 65) & (data <= 90), data + 32, data)
    triple = np.zeros(len(data), bool)
    triple[2:] = letter[2:] & (low[2:] == low[1:-1]) & (low[1:-1] == low[:-2]) & (data[2:] < 128)
    per_word = lambda flags: np.diff(np.cumsum(np.append(0, flags))[np.stack([begin, end])], axis=0)[0]
    runs = per_word(starts)
    last = data[end - 1]
    sure = (runs > 1) | ((runs > 0) & (_STANDS_FOR_LETTER[data[begin]] | ((last >= 48) & (last < 58)))) | (per_word(triple) > 0)
    # Doubled letters and look-alikes are found among characters, which may have several bytes.
    first = (data < 128) | (data >= 192)
    codes = np.frombuffer(low.tobytes().decode().encode("utf-32-le"), np.uint32)
    hint = np.isin(codes, _LOOK_ALIKE_CODES)
    hint[1:] |= (codes[1:] == codes[:-1]) & letter[first][1:]
    flags = np.zeros(len(data), bool)
    flags[first] = hint
    odd = np.flatnonzero(sure | (per_word(flags) > 0))
    # Letters with gaps: words of one character each, side by side in one text.
    single = (per_word(first) == 1) & (letter[begin] | _STANDS_FOR_LETTER[data[begin]])
    head = np.flatnonzero(single & np.append(True, ~single[:-1] | (text[1:] != text[:-1])))
    stop = np.append(np.flatnonzero(~single), len(single))
    stop = np.minimum(stop[np.searchsorted(stop, head)], np.searchsorted(text, text[head], side="right"))
    head, stop = head[stop - head > 1], stop[stop - head > 1]
    spans = [(odd, odd + 1, sure[odd]), (head, stop, stop - head >= GAPPED)]
    # The word may go on in the words around the letters, and the outer letters may be words of their own.
    # Digits alone are numbers, whatever stands around them.
    signs = np.cumsum(np.append(0, (data[begin] < 48) | (data[begin] > 57)))
    some = signs[stop] > signs[head]
    head, stop = head[some], stop[some]
    for before in (-1, 0, 1):
        for after in (-1, 0, 1):
            a, b = head + before, stop + after
            fits = (a >= 0) & (b <= len(text)) & (b - a > 1)
            a, b, own = a[fits], b[fits], text[head[fits]]
            fits = (text[a] == own) & (text[b - 1] == own)
            if before or after:
                spans.append((a[fits], b[fits], np.zeros(fits.sum(), bool)))
    a, b, known = (np.concatenate(x) for x in zip(*spans))
    return text[a], begin[a], end[b - 1], known


def terms(data: np.ndarray, offsets: np.ndarray, read) -> tuple[np.ndarray, np.ndarray, list[tuple[int, str, str, bool]]]:
    """Text and hash of all words and their beginnings, restored ones included, and what was restored.

    ``read`` gives the readings of a word. What was restored has the text, the word, its
    reading and whether ordinary spelling is ruled out.
    """
    begin, _, hashes = words(data, offsets, BY_PUNCTUATION, STEMS)
    owner = np.searchsorted(offsets, begin, side="right") - 1
    restored, whole = [], data.tobytes()
    for text, a, b, sure in zip(*(x.tolist() for x in disguised(data, offsets))):
        before = " ".join(whole[a:b].decode().lower().split())
        restored += [(text, before, x, sure) for x in read(before)]
    if restored:
        more, ends = text_bytes(pa.array([x[2] for x in restored]))
        begin, _, added = words(more, ends, BY_PUNCTUATION, STEMS)
        owner = np.append(owner, np.array([x[0] for x in restored])[np.searchsorted(ends, begin, side="right") - 1])
        hashes = np.concatenate([hashes, added])
    return np.repeat(owner, hashes.shape[1]), hashes.ravel(), restored


def train(known: pd.DataFrame, read) -> tuple[np.ndarray, np.ndarray, float]:
    """Choose the terms that toxic texts share and weigh them by logistic regression: hashes, weights, base."""
    known = known.sort_values("y", ascending=False, kind="stable", ignore_index=True)
    y, weight = known["y"].to_numpy(float), known["weight"].to_numpy(float)

    def pairs(texts: pd.Series, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct texts and terms, of the terms in ``among`` if given."""
        owners, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        for low in range(0, len(texts), 128):
            owner, hashes, _ = terms(*text_bytes(pa.array(texts.iloc[low:low + 128], pa.string())), read)
            if among is not None:
                some = np.isin(hashes, among)
                owner, hashes = owner[some], hashes[some]
            order = np.lexsort((hashes, owner))
            owner, hashes = owner[order], hashes[order]
            new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[:len(owner)]
            owners.append(owner[new] + low)
            found.append(hashes[new])
        return np.concatenate(owners), np.concatenate(found)

    # Only terms that toxic texts share are looked for in the others.
    n_toxic = int(y.sum())
    names, toxic = np.unique(pairs(known["text"][:n_toxic])[1], return_counts=True)
    shared = toxic >= min(SHARED_BY, max(1, n_toxic // 8))
    names, toxic = names[shared], toxic[shared]
    owner, hashes = pairs(known["text"], names)
    term = np.searchsorted(names, hashes)
    clean = np.bincount(term, 1 - y[owner], len(names))
    lift = toxic / max(1, y.sum()) - 4 * clean / max(1, (1 - y).sum())
    chosen = np.flatnonzero(lift > 0)
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    # Texts and terms are kept as pairs, which are far fewer than the cells of their matrix.
    has = place[term] >= 0
    owner, term = owner[has], place[term[has]]
    net = {"terms": np.zeros(len(chosen)), "base": np.zeros(1)}
    descent = Adam(net, 0.1)
    for _ in range(600):
        off = (sigmoid(np.bincount(owner, net["terms"][term], len(known)) + net["base"]) - y) * weight / weight.sum()
        descent.step({"terms": np.bincount(term, off[owner], len(chosen)) + 1e-4 * net["terms"], "base": off.sum(keepdims=True)})
    return names[chosen], net["terms"], float(net["base"][0])


def score_toxicity(docs: DataFrame, learn_from: DataFrame, labels: DataFrame) -> DataFrame:
    """Add score and restored to ``docs`` (without its text), learning ``toxic`` from ``labels`` for texts of ``learn_from``.

    ``score`` tells how likely a text is toxic; ``restored`` maps disguised words to their readings.
    Words that may just be spelled so, such as those with a doubled letter, are among them only if
    their reading is a term of the score.
    """
    costs = letter_triples(docs if "text" in docs.columns else docs.select("row.text"))
    model = fitted(labelled_texts(learn_from, labels, "toxic", TEXTS), lambda known: train(known, _reader(costs.tobytes())))
    names, weights, base = model or (np.empty(0, np.uint64), np.empty(0), 0.0)
    # Most words are none of the terms; a small table of hash values tells so at once.
    maybe = np.zeros(1 << 16, bool)
    maybe[names & np.uint64(0xFFFF)] = True

    def telling(readings: list[str]) -> set[str]:
        """Those readings that hold a term of the score."""
        data, ends = text_bytes(pa.array(readings, pa.string()))
        begin, _, hashes = words(data, ends, BY_PUNCTUATION, STEMS)
        return {readings[i] for i in np.searchsorted(ends, begin[np.isin(hashes, names).any(axis=1)], side="right") - 1}

    def score(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        owner, hashes, restored = terms(data, offsets, _reader(costs.tobytes()))
        some = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
        place = np.searchsorted(names, hashes[some])
        some, place = some[place < len(names)], place[place < len(names)]
        equal = names[place] == hashes[some]
        pairs = np.unique(owner[some[equal]] * max(1, len(names)) + place[equal])
        total = base + np.bincount(pairs // max(1, len(names)), weights[pairs % max(1, len(names))], len(offsets) - 1)
        changes: list[list[tuple[str, str]]] = [[] for _ in range(len(offsets) - 1)]
        told = telling(list({x[2] for x in restored if not x[3]}))
        for text, before, after, sure in restored:
            if sure or after in told:
                changes[text].append((before, after))
        kind = pa.list_(pa.struct([("word", pa.string()), ("reading", pa.string())]))
        return [pa.array(sigmoid(total)), pa.array([[{"word": a, "reading": b} for a, b in x] for x in changes], kind)]

    return scored(docs, score, "score double, restored array<struct<word:string,reading:string>>")


@lru_cache(1)
def _reader(costs: bytes):
    """``readings`` with the language model ``costs``, which remembers recent words."""
    table = np.frombuffer(costs).reshape(LETTERS, LETTERS, LETTERS)
    return lru_cache(1 << 15)(lambda word: readings(word, table))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from training."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = remainder(4) == 2
    out = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.filter(~held_out), labels.filter(~held_out))
    return out.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` that are not toxic, unchanged."""
    return kept_rows(docs, lambda rows: score_toxicity(rows, docs.filter(remainder(4) != 2), labels.filter(remainder(4) != 2)), F.col("score") < TOXIC)
