"""Language of texts from a bidirectional gated recurrent network over bytes.

The network reads a text in stretches of bytes, from both ends, and gives every byte
position a probability for each language. A text's probabilities are the means over all
its positions. It is trained in numpy by backpropagation through time.

Texts that are null or have no letter are ``und`` with score 0, and so is everything if no
row has both a text and a language. Repeated rows are scored one by one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.training import Adam, fitted, remainder, sample, scored

#: Training texts of each language, at most about, and the stretches taken from all over each.
TEXTS, TAKEN = 400, 32
#: Bytes that the network reads in one go, its state in each direction, and training steps.
STRETCH, STATE, STEPS = 48, 8, 300
WAYS = ("ahead", "back")
PAD = 255  # no UTF-8 text holds this byte


def train(texts: list[str], labels: np.ndarray, n_labels: int, steps: int = STEPS) -> dict[str, np.ndarray]:
    """Fit the network to stretches of labelled texts, drawn from the whole of each text."""
    random = np.random.default_rng(7)
    cut = [_stretches(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())])) for t in texts]
    cut = [c if len(c) <= TAKEN else c[random.choice(len(c), TAKEN, replace=False)] for c in cut]
    data, y = np.concatenate(cut), np.repeat(labels, [len(c) for c in cut])
    groups = [np.flatnonzero(y == k) for k in range(n_labels)]
    net = {"bias": np.zeros(n_labels)}
    for way in WAYS:
        net |= {f"in_{way}": random.normal(0, 0.3, (256, 3 * STATE)), f"own_{way}": random.normal(0, 0.3, (STATE, 3 * STATE)), f"out_{way}": random.normal(0, 0.3, (STATE, n_labels))}
    descent = Adam(net, 0.02)
    for _ in range(steps):
        rows = np.concatenate([random.choice(g, 256 // n_labels + 1) for g in groups if len(g)])
        descent.step(_slopes(net, data[rows], y[rows]))
    return {k: v.astype(np.float32) for k, v in net.items()}


def predict_language(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Add lang_pred and score to ``docs`` (without its text), learning from the text and lang of ``learn_from``."""
    rows = sample(learn_from.filter("text is not null").select("doc_id", "lang", "text"), "lang", TEXTS)

    def fit(known: pd.DataFrame) -> tuple[list[str], dict[str, np.ndarray]]:
        names = sorted(known["y"].unique())
        return names, train(known["text"].tolist(), np.searchsorted(names, known["y"]), len(names))

    names, net = fitted(rows.withColumnRenamed("lang", "y"), fit) or ([], {})

    def score(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        shares = _shares(net, data, offsets) if names else np.zeros((len(offsets) - 1, 1))
        lettered = _with_letters(data, offsets)
        found = np.where(lettered, np.array(names or ["und"], object)[shares.argmax(axis=1)], "und")
        return [pa.array(found, pa.string()), pa.array(np.where(lettered, np.clip(shares.max(axis=1), 0, 1), 0.0))]

    return scored(docs, score, "lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = remainder(4) == 2
    return predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.filter(~held_out))


def _with_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts have a letter of any script."""
    plain = np.append(0, np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122)))
    found = np.diff(plain[offsets]) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode())
    return found


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All texts as rows of STRETCH bytes; the last row of a text is padded."""
    sizes = np.diff(offsets)
    rows = -(-sizes // STRETCH)
    starts = np.concatenate([[0], np.cumsum(rows)]) * STRETCH
    out = np.full(starts[-1], PAD, np.uint8)
    out[np.arange(len(data)) + np.repeat(starts[:-1] - offsets[:-1], sizes)] = data
    return out.reshape(-1, STRETCH)


def _read(net: dict[str, np.ndarray], way: str, data: np.ndarray, steps: list[tuple] | None = None) -> np.ndarray:
    """States (position, row, state) of one direction; ``steps`` collects what training needs."""
    inputs, own = net[f"in_{way}"].copy(), net[f"own_{way}"].copy()
    # The two gates are sigmoids, computed as tanh of half their input.
    inputs[:, :2 * STATE] *= 0.5
    own[:, :2 * STATE] *= 0.5
    state, out = np.zeros((len(data), STATE), inputs.dtype), np.empty((STRETCH, len(data), STATE), inputs.dtype)
    for at in range(STRETCH) if way == "ahead" else reversed(range(STRETCH)):
        given, carried = inputs[data[:, at]], state @ own
        gates = np.tanh(given[:, :2 * STATE] + carried[:, :2 * STATE])
        gates *= 0.5
        gates += 0.5
        keep, reset, told = gates[:, :STATE], gates[:, STATE:], carried[:, 2 * STATE:]
        fresh = np.tanh(given[:, 2 * STATE:] + reset * told)
        if steps is not None:
            steps.append((at, state, keep, reset, fresh, told))
        state = fresh + keep * (state - fresh)
        out[at] = state
    return out


def _odds(net: dict[str, np.ndarray], states: dict[str, np.ndarray]) -> np.ndarray:
    """Each position's probabilities of the languages."""
    x = states["ahead"] @ net["out_ahead"] + states["back"] @ net["out_back"] + net["bias"]
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    return x / x.sum(axis=-1, keepdims=True)


def _slopes(net: dict[str, np.ndarray], data: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the cross entropy at all positions, by backpropagation through time."""
    steps: dict[str, list[tuple]] = {way: [] for way in WAYS}
    states = {way: _read(net, way, data, steps[way]) for way in WAYS}
    off = _odds(net, states)
    off[:, np.arange(len(y)), y] -= 1
    real = (data != PAD).T
    off *= real[:, :, None] / real.sum()
    slopes = {"bias": off.sum(axis=(0, 1))}
    for way in WAYS:
        slopes[f"out_{way}"] = np.einsum("tns,tnl->sl", states[way], off)
        by_input, by_own = np.zeros_like(net[f"in_{way}"]), np.zeros_like(net[f"own_{way}"])
        later = np.zeros((len(data), STATE))
        for at, before, keep, reset, fresh, told in reversed(steps[way]):
            later = later + off[at] @ net[f"out_{way}"].T
            new = later * (1 - keep) * (1 - fresh**2)
            inner = np.concatenate([later * (before - fresh) * keep * (1 - keep), new * told * reset * (1 - reset), new], axis=1)
            np.add.at(by_input, data[:, at], inner)
            inner[:, 2 * STATE:] *= reset
            by_own += before.T @ inner
            later = later * keep + inner @ net[f"own_{way}"].T
        slopes |= {f"in_{way}": by_input, f"own_{way}": by_own}
    return slopes


def _shares(net: dict[str, np.ndarray], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean probabilities of the languages over all positions of each text."""
    rows = _stretches(data, offsets)
    found = np.empty((len(rows), len(net["bias"])))
    for low in range(0, len(rows), 4096):
        part = rows[low:low + 4096]
        odds = _odds(net, {way: _read(net, way, part) for way in WAYS})
        found[low:low + 4096] = np.einsum("tnl,nt->nl", odds, (part != PAD).astype(np.float32))
    ends = np.cumsum(-(-np.diff(offsets) // STRETCH))
    total = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)])
    return np.diff(total[np.concatenate([[0], ends])], axis=0) / np.maximum(np.diff(offsets), 1)[:, None]
