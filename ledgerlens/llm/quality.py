"""Text quality by attention-based multiple-instance learning.

A text is a bag of passages of equal word counts. Each passage is encoded from its byte
patterns and repeated words; gated attention, learned from the labels of whole texts,
weighs the passages, and the weighted sum is scored. So a long text is judged by the
passages that tell most.

Null and empty texts are one passage without words. Repeated rows are scored one by one.
Without labels every score is 0.5; with labels of one kind the scores approach it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.training import Adam, fitted, kept_rows, labelled_texts, remainder, scored, sigmoid
from ledgerlens.llm.words import BY_SPACE, text_bytes, words

#: Labelled texts of each kind that training uses, at most about.
TEXTS = 2500
#: Words of a passage, size of its encoding and of the attention, and training steps.
PASSAGE, CODE, ATTENTION, STEPS = 64, 12, 8, 400
#: Scores below this mark reject a text.
KEEP = 0.3

#: Kinds of bytes, by the characters in them; the rest are control characters.
_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\t\r", ".", ",;:", "!?", "|", "#$%&*@^~+=", "\"'`()[]", "<>{}", "-_/\\"]
_KIND = np.full(256, 15, np.uint8)
_KIND[128:] = 14
for _k, _characters in enumerate(_KINDS):
    _KIND[[ord(c) for c in _characters]] = _k


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and how many passages each text has (one at least)."""
    begin, end, hashes = words(data, offsets, BY_SPACE)
    n_words = np.diff(np.searchsorted(begin, offsets))
    counts = np.maximum(1, -(-n_words // PASSAGE))
    own = np.repeat(np.arange(len(counts)), counts)
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    place = np.arange(len(own)) - first[own]
    word = (np.cumsum(n_words) - n_words)[own] + place * PASSAGE
    # A text's first passage begins with the text, the others with their first word.
    start = np.where(place == 0, offsets[:-1][own], np.append(begin, 0)[np.minimum(word, len(begin))])
    size = np.diff(np.append(start, offsets[-1]))
    kinds = _KIND[data]
    pairs = kinds.astype(np.int64)
    pairs[1:] += 16 * kinds[:-1].astype(np.int64)
    pairs += np.repeat(np.arange(len(own)) * 256, size)
    shapes = np.bincount(pairs, minlength=256 * len(own)).reshape(-1, 256) / np.maximum(size, 1)[:, None]
    # Words side by side in rows of PASSAGE; unique fillers never count as repeated.
    grid = np.arange(len(own) * PASSAGE, dtype=np.uint64)
    text = np.repeat(np.arange(len(counts)), n_words)
    grid[first[text] * PASSAGE + np.arange(len(begin)) - (np.cumsum(n_words) - n_words)[text]] = hashes[:, 0] | np.uint64(1 << 63)
    grid = np.sort(grid.reshape(-1, PASSAGE), axis=1)
    held = np.clip(n_words[own] - place * PASSAGE, 1, PASSAGE)
    repeated = (grid[:, 1:] == grid[:, :-1]).sum(axis=1) / held
    return np.column_stack([shapes, repeated, np.log1p(size / held), np.log1p(held)]).astype(np.float32), counts


def _pooled(net: dict[str, np.ndarray], x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Encodings, attention and score of each text."""
    first = np.cumsum(counts) - counts
    code = np.tanh((x - net["mean"]) / net["spread"] @ net["code"] + net["code_b"])
    say, gate = np.tanh(code @ net["say"]), sigmoid(code @ net["gate"])
    weight = (say * gate) @ net["weigh"]
    weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, first), counts))
    weight /= np.repeat(np.add.reduceat(weight, first), counts)
    whole = np.add.reduceat(weight[:, None] * code, first)
    return {"code": code, "say": say, "gate": gate, "weight": weight, "whole": whole, "score": sigmoid(whole @ net["judge"] + net["judge_b"])}


def train(x: np.ndarray, counts: np.ndarray, y: np.ndarray, weights: np.ndarray, steps: int = STEPS) -> dict[str, np.ndarray]:
    """Fit encoder, attention and judge together to the labels of whole texts."""
    random = np.random.default_rng(7)
    net = {
        "code": random.normal(0, x.shape[1] ** -0.5, (x.shape[1], CODE)), "code_b": np.zeros(CODE), "say": random.normal(0, 0.3, (CODE, ATTENTION)),
        "gate": random.normal(0, 0.3, (CODE, ATTENTION)), "weigh": random.normal(0, 0.3, ATTENTION), "judge": random.normal(0, 0.3, CODE), "judge_b": np.zeros(1)}
    fixed = {"mean": x.mean(axis=0), "spread": x.std(axis=0) + 1e-3}
    descent, first = Adam(net, 0.01), np.cumsum(counts) - counts
    for _ in range(steps):
        chosen = random.choice(len(y), min(len(y), 256), replace=False)
        n = counts[chosen]
        rows = np.repeat(first[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
        own = np.repeat(np.arange(len(n)), n)
        part, f = x[rows], _pooled(net | fixed, x[rows], n)
        off = (f["score"] - y[chosen]) * weights[chosen] / weights[chosen].sum()
        to_whole = off[:, None] * net["judge"]
        to_weight = f["weight"] * ((f["code"] * to_whole[own]).sum(axis=1) - (f["whole"] * to_whole).sum(axis=1)[own])
        to_say = to_weight[:, None] * net["weigh"] * f["gate"] * (1 - f["say"] ** 2)
        to_gate = to_weight[:, None] * net["weigh"] * f["say"] * f["gate"] * (1 - f["gate"])
        to_code = (f["weight"][:, None] * to_whole[own] + to_say @ net["say"].T + to_gate @ net["gate"].T) * (1 - f["code"] ** 2)
        descent.step({
            "code": ((part - fixed["mean"]) / fixed["spread"]).T @ to_code + 1e-5 * net["code"], "code_b": to_code.sum(axis=0), "say": f["code"].T @ to_say,
            "gate": f["code"].T @ to_gate, "weigh": (f["say"] * f["gate"]).T @ to_weight, "judge": f["whole"].T @ off, "judge_b": off.sum(keepdims=True)})
    return {k: v.astype(np.float32) for k, v in (net | fixed).items()}


def score_quality(docs: DataFrame, learn_from: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` to ``docs`` (without its text): how likely ``quality`` is 1, as ``labels`` mark texts of ``learn_from``."""
    def fit(known: pd.DataFrame) -> dict[str, np.ndarray]:
        parts = [passages(*text_bytes(pa.array(known["text"][low:low + 256], pa.string()))) for low in range(0, len(known), 256)]
        x, counts = (np.concatenate(p) for p in zip(*parts))
        return train(x, counts, known["y"].to_numpy(float), known["weight"].to_numpy(float))

    net = fitted(labelled_texts(learn_from, labels, "quality", TEXTS), fit)

    def score(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        if net is None:
            return [pa.array(np.full(len(offsets) - 1, 0.5))]
        return [pa.array(_pooled(net, *passages(data, offsets))["score"].astype(np.float64))]

    return scored(docs, score, "score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from training."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = remainder(5) == 0
    out = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.filter(~held_out), labels.filter(~held_out))
    return out.withColumn("predicted", (F.col("score") >= KEEP).cast("int"))


def good_only(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the rows of ``docs`` of good quality, unchanged."""
    return kept_rows(docs, lambda rows: score_quality(rows, docs.filter(remainder(5) != 0), labels.filter(remainder(5) != 0)), F.col("score") >= KEEP)
