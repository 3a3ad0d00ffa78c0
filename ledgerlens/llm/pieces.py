"""Sampled subword segmentations that decode to exactly the text they came from.

All ways to cut a text into pieces of a SentencePiece vocabulary form a lattice. Forward
filtering sums the weights of all paths up to each byte; backward sampling then draws one
path, so each segmentation comes with its own probability. The draws depend on the row's
key and the place in the text only, so a rerun gives the same pieces.

Spaces are the vocabulary's visible blanks, and nothing is normalised or added. A character
without a piece of its own is spelled with byte pieces, and so is a literal visible blank.
A null text has null pieces, an empty text has none. Repeated rows get equal pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ledgerlens.llm.words import mix, powers, slices, text_bytes, text_groups

#: Text bytes that are segmented together.
GROUP = 1 << 19

_CODES = mix(np.arange(1000, 1256, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@dataclass
class Vocabulary:
    """Pieces as bytes, with what segmenting needs to find them."""

    spelled: list[bytes]  # by id; empty for control pieces
    byte_ids: np.ndarray  # id of each byte's piece
    lengths: list[int]  # of all pieces but byte pieces
    keys: np.ndarray  # sorted hashes of these pieces
    ids: np.ndarray  # in the order of ``keys``
    weights: np.ndarray  # log weights, in the order of ``keys``
    maybe: np.ndarray  # hash values that occur, as a first test
    joined: np.ndarray  # byte pairs that occur inside pieces


def read_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model file that has byte pieces.

    A model that scores its pieces by rank gives no probabilities; piece weights then fall
    with the rank, as word frequencies do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    spelled, byte_ids, normal = [], np.full(256, -1), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
            spelled.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            spelled.append(piece.replace("▁", " ").encode())
            normal.append(i)
    if (byte_ids < 0).any():
        raise ValueError("the vocabulary needs a piece for every byte")
    scores = np.array([model.get_score(i) for i in normal])
    weights = -np.log(2 - scores) if (scores == np.round(scores)).all() else scores
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True  # never cut inside a character
    for i in normal:
        piece = np.frombuffer(spelled[i], np.uint8)
        joined[piece[:-1], piece[1:]] = True
    keys = np.array([_hash(np.frombuffer(spelled[i], np.uint8)) for i in normal], np.uint64)
    order = np.argsort(keys)
    maybe = np.zeros(1 << 20, bool)
    maybe[_slot(keys)] = True
    return Vocabulary(spelled, byte_ids, sorted({len(spelled[i]) for i in normal}), keys[order], np.array(normal)[order], weights[order], maybe, joined)


def encode(docs: DataFrame, vocabulary: Vocabulary, key: Column) -> DataFrame:
    """Add ``pieces`` (array<int>) to ``docs``: one sampled segmentation of each ``text``, seeded by ``key``.

    A column of this name is replaced.
    """
    kept = [f for f in docs.schema if f.name != "pieces"]
    names = [f.name for f in kept]

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            seeds = batch["piece seed"].to_numpy().view(np.uint64)
            for low, high in text_groups(np.diff(offsets), GROUP):
                own = offsets[low:high + 1] - offsets[low]
                found, ends = _sample(vocabulary, data[offsets[low]:offsets[high]], own, seeds[low:high])
                missing = batch["text"][low:high].is_null()
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()), mask=missing)
                yield pa.RecordBatch.from_arrays([*[batch[c][low:high] for c in names], pieces], [*names, "pieces"])

    seeded = docs.withColumn("piece seed", F.xxhash64(key))
    return seeded.mapInArrow(segment, StructType([*kept, StructField("pieces", ArrayType(IntegerType()))]))


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded`` to ``rows``: the text that ``pieces`` spell. Bytes that are no UTF-8 become replacement signs."""
    size = np.array([len(p) for p in vocabulary.spelled])
    flat, first = np.frombuffer(b"".join(vocabulary.spelled), np.uint8), np.cumsum(size) - size
    kept = [f for f in rows.schema if f.name != "decoded"]
    names = [f.name for f in kept]

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = np.array(batch["pieces"].value_lengths().fill_null(0))
            for low, high in text_groups(counts, GROUP):
                part = batch.slice(low, high - low)
                ids = part["pieces"].flatten().to_numpy(zero_copy_only=False)
                width = size[ids]
                ends = np.concatenate([[0], np.cumsum(width)])
                data = flat[np.repeat(first[ids] - ends[:-1], width) + np.arange(ends[-1])]
                stops = ends[np.concatenate([[0], np.cumsum(counts[low:high])])]
                missing = part["pieces"].is_null()
                text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(data)])
                try:
                    text = text.cast(pa.string())
                except pa.ArrowInvalid:
                    text = pa.array([x.decode(errors="replace") for x in text.to_pylist()], pa.string())
                text = pa.compute.if_else(missing, pa.scalar(None, pa.string()), text)
                yield pa.RecordBatch.from_arrays([*[part[c] for c in names], text], [*names, "decoded"])

    return rows.mapInArrow(spell, StructType([*kept, StructField("decoded", StringType())]))


def model_path() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Sampled pieces of every document, and the text decoded from them."""
    vocabulary = read_vocabulary(model_file or model_path())
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    out = decode(encode(docs, vocabulary, F.col("doc_id")), vocabulary)
    return out.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "decoded", F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def _hash(piece: np.ndarray) -> int:
    return int((_CODES[piece] * powers(len(piece))[0]).sum(dtype=np.uint64))


def _slot(keys: np.ndarray) -> np.ndarray:
    return keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)


def _sample(v: Vocabulary, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts end to end, and the offsets between the texts."""
    if not len(data):
        return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
    # No piece crosses a cut, so equal stretches between cuts share one lattice.
    cut = np.append(True, ~v.joined[data[:-1], data[1:]])
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    begin = np.flatnonzero(cut)
    end = np.append(begin[1:], len(data))
    total, down = _prefix(data)
    keys = mix((total[end] - total[begin]) * down(begin) + (end - begin).astype(np.uint64))
    _, first, kind = np.unique(keys, return_index=True, return_inverse=True)
    size = (end - begin)[first]
    base = np.concatenate([[0], np.cumsum(size + 1)])  # nodes: the places between bytes, of each stretch
    source = np.repeat(begin[first] - np.concatenate([[0], np.cumsum(size)])[:-1], size) + np.arange(size.sum())
    edge_from, edge_id, share = _lattice(v, data[source], size, base)

    text = np.searchsorted(offsets, begin, side="right") - 1
    at, node, stop = end.copy(), base[kind] + (end - begin), base[kind]
    place, seed = -offsets[text], seeds[text]
    ids = np.full(len(data), -1, np.int32)
    while len(at):
        draw = mix(seed + (at + place).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)) >> np.uint64(11)
        edge = np.searchsorted(share, node + draw * 2.0**-53, side="right")
        edge = np.minimum(edge, len(share) - 1)
        before = edge_from[edge]
        at = at - (node - before)
        ids[at] = edge_id[edge]
        more = before > stop
        at, node, stop, place, seed = at[more], before[more], stop[more], place[more], seed[more]
    starts = np.flatnonzero(ids >= 0)
    return ids[starts], np.searchsorted(starts, offsets)


def _prefix(data: np.ndarray):
    """Running sums from which the hash of any stretch follows, and the factor for its start."""
    up, low = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up, out=total[1:])
    return total, lambda at: low[at]


def _lattice(v: Vocabulary, data: np.ndarray, size: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pieces in the distinct stretches as edges sorted by end node: start, id, share.

    ``share`` is an end node's number plus the running probability of the edges into it.
    """
    owner = np.repeat(np.arange(len(size)), size)
    node = np.arange(len(data)) + owner  # each stretch has one node more than bytes
    left = base[owner] + size[owner] - node  # bytes up to the stretch's end
    total, down = _prefix(data)
    starts = (data < 0x80) | (data >= 0xC0)
    width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    spelled = starts.copy()  # characters without a piece
    froms, tos, ids, weights = [], [], [], []
    at = np.flatnonzero(starts)
    for n in v.lengths:
        at = at[left[at] >= n]
        keys = (total[at + n] - total[at]) * down(at)
        some = v.maybe[_slot(keys)]
        here, keys = at[some], keys[some]
        found = np.minimum(np.searchsorted(v.keys, keys), len(v.keys) - 1)
        same = v.keys[found] == keys
        here, found = here[same], found[same]
        froms.append(node[here])
        tos.append(node[here] + n)
        ids.append(v.ids[found])
        weights.append(v.weights[found])
        spelled[here[width[here] == n]] = False
    head = np.flatnonzero(spelled)
    single = np.concatenate([head[width[head] > k] + k for k in range(4)])
    froms.append(node[single])
    tos.append(node[single] + 1)
    ids.append(v.byte_ids[data[single]])
    weights.append(np.full(len(single), v.weights.min()))

    start, to, piece, weight = (np.concatenate(x) for x in (froms, tos, ids, weights))
    order = np.argsort(to, kind="stable")
    start, to, piece, weight = start[order], to[order], piece[order], weight[order]
    places = np.arange(base[-1]) - np.repeat(base[:-1], size + 1)
    depth = places[to]
    order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
    depth = depth[order]
    reach = np.full(base[-1], -np.inf)
    reach[base[:-1]] = 0
    share = np.empty(len(to))
    levels = np.flatnonzero(np.append(True, depth[1:] != depth[:-1]))
    for low, high in zip(levels, np.append(levels[1:], len(depth))):
        # All edges that end equally far from the start of their stretch.
        own = order[low:high]
        value, goal = reach[start[own]] + weight[own], to[own]
        heads = np.flatnonzero(np.append(True, goal[1:] != goal[:-1]))
        count = np.diff(np.append(heads, len(goal)))
        top = np.maximum.reduceat(value, heads)
        top[top == -np.inf] = 0
        part = np.exp(value - np.repeat(top, count))
        whole = np.add.reduceat(part, heads)
        with np.errstate(divide="ignore"):
            reach[goal[heads]] = top + np.log(whole)
        run = np.cumsum(part)
        run -= np.repeat(run[heads] - part[heads], count)
        share[own] = goal + np.minimum(run / np.repeat(np.maximum(whole, 1e-300), count), 1)
        share[own[heads + count - 1]] = goal[heads] + 1
    return start, piece, share
