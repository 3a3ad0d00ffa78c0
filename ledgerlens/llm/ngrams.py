"""Text probabilities from word pairs by deleted interpolation.

The probability of a word after another mixes three estimates: how often it followed that
word, how often it occurs at all, and an equal share for every word. The mixture depends on
how often the earlier word was seen: rare contexts say little. The weights are learned by
expectation-maximisation on texts that were left out of the counts for this purpose.

Texts travel as blocks of words. Each block asks once for the count of every distinct word
and pair in it; the questions are dealt to tasks by a hash of the word or pair, and the
counts come back to the block. So no task holds the whole vocabulary, and a word that is
in every text costs one question for each block.

A null text has no words, only its end. Repeated rows are counted and scored one by one.
Without training texts every word gets an equal share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.training import remainder
from ledgerlens.llm.words import BY_SPACE, mix, slices, text_bytes, text_groups, word_hashes
from ledgerlens.session import written

#: Words in a block, about; a longer text is a block of its own.
BLOCK = 500_000
#: Words and pairs that one task counts, about.
PART = 1_000_000
#: What a block is used for.
SCORED, LEARNED, WEIGHED = 0, 1, 2
#: Rounds of expectation-maximisation.
ROUNDS = 50
#: Bytes of a word's or pair's hash that travel, beside the part that it is dealt to.
KEY_BYTES = 6

BEGIN, END = np.uint64(1), np.uint64(2)


def text_probabilities(docs: DataFrame, use: Column) -> DataFrame:
    """Score the ``text`` of all ``docs`` (doc_id, text) under a model of those that ``use`` marks.

    ``use`` is SCORED (score only), LEARNED (count too) or WEIGHED (count too, and learn the
    mixture). Returns doc_id, use, n_tokens, n_known, train_tokens, base_score (single words,
    with 0.1 added to each count) and score, both as log10.
    """
    blocks = written(_blocks(docs.select("doc_id", "text", use.cast("int").alias("use"))), "ngram_blocks")
    sizes = blocks.groupBy("use").agg(F.sum("n_tokens").alias("tokens"), F.sum(F.size("doc_id")).alias("texts")).toPandas().set_index("use")
    if sizes.empty:
        return _scores(blocks.withColumn("counts", F.array().cast("array<struct<length:int,part:int,n:binary,rest:binary>>")), docs, {}, np.zeros((1, 3)))
    trained = sizes[sizes.index != SCORED].sum()
    parts = max(1, int(sizes["tokens"].sum()) // PART)
    counts = written(_count(blocks, parts), "ngram_counts")
    known = counts.filter("block = -1").agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]
    back = counts.filter("block >= 0").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("length", "part", "n", "rest"))).alias("counts"))
    answered = blocks.join(back, "block")
    seen = sizes.loc[sizes.index == LEARNED].sum()
    rest = {"tokens": int(seen["tokens"]), "texts": int(seen["texts"]), "words": int(known)}
    mixture = _mixture(answered.filter(F.col("use") == WEIGHED), rest)
    return _scores(answered, docs, {"tokens": int(trained["tokens"]), "texts": int(trained["texts"]), "words": int(known)}, mixture)


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of every document; a tenth is held out, a ninth of the rest weighs the estimates."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    use = F.when(remainder(10) == 0, SCORED).when(remainder(10) == 1, WEIGHED).otherwise(LEARNED)
    out = text_probabilities(docs, use)
    return out.select("doc_id", (F.col("use") == SCORED).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, with their count and width ahead."""
    return np.array([len(values), values.itemsize], np.int64).tobytes() + pa.compress(np.ascontiguousarray(values).tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    n, width = np.frombuffer(packed[:16], np.int64)
    return np.frombuffer(pa.decompress(packed[16:], int(n * width), "zstd", asbytes=True), kind)


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts of one use as blocks: their word counts, distinct words, and every word's place among these."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[int, list[tuple]] = {}

        def block(use: int) -> pa.RecordBatch:
            nonlocal number
            ids, counts, hashes = zip(*held.pop(use))
            names, index = np.unique(np.concatenate(hashes), return_inverse=True)
            number += 1
            counts = np.concatenate(counts)
            return pa.RecordBatch.from_arrays([
                pa.array([number], pa.int64()), pa.array([use], pa.int32()), pa.array([int(counts.sum())], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), pa.concat_arrays(ids)), pa.array([_pack(counts)]),
                pa.array([names.tobytes()], pa.binary()), pa.array([_pack(index.astype(np.int32))]),
            ], ["block", "use", "n_tokens", "doc_id", "counts_of_texts", "names", "index"])

        for batch in slices(batches):
            for use in np.unique(batch["use"].to_numpy()):
                part = batch.filter(pa.compute.equal(batch["use"], int(use)))
                data, offsets = text_bytes(part["text"])
                for low, high in text_groups(np.diff(offsets), 1 << 20):
                    own = offsets[low:high + 1]
                    hashes, counts = word_hashes(data[own[0]:own[-1]], own - own[0], BY_SPACE)
                    hashes = np.insert(hashes, np.cumsum(counts), END)
                    held.setdefault(int(use), []).append((part["doc_id"][low:high], counts + 1, hashes))
                    if sum(len(x[2]) for x in held[int(use)]) >= BLOCK:
                        yield block(int(use))
        for use in list(held):
            yield block(use)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(gather, f"block long, use int, n_tokens long, doc_id array<{kind}>, counts_of_texts binary, names binary, index binary")


def _questions(names: np.ndarray, index: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes and counts of a block's distinct words, then of its distinct pairs, and each word's pair."""
    before = np.concatenate([[0], index[:-1].astype(np.int64) + 1])
    before[np.cumsum(counts)[:-1]] = 0
    pairs, pair, n_pairs = np.unique(before * len(names) + index, return_inverse=True, return_counts=True)
    earlier = np.append(BEGIN, names)[pairs // len(names)]
    return mix(names), np.bincount(index, minlength=len(names)), mix(earlier * np.uint64(0x9E3779B97F4A7C15) + names[pairs % len(names)]), n_pairs, before, pair


def _count(blocks: DataFrame, parts: int) -> DataFrame:
    """Training counts of every word (length 1) and pair (length 2) that a block asks for.

    ``n`` counts all training texts, ``rest`` leaves out those that weigh the mixture. Block -1
    holds the number of distinct training words.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                number, use, names, index, counts = (batch[c][row].as_py() for c in ("block", "use", "names", "index", "counts_of_texts"))
                words, n_words, pairs, n_pairs, _, _ = _questions(np.frombuffer(names, np.uint64), _unpack(index, np.int32), _unpack(counts, np.int64))
                for length, keys, n in ((1, words, n_words), (2, pairs, n_pairs)):
                    order = np.argsort(keys)
                    keys, n = keys[order], n[order]
                    part = (keys.astype(np.float64) * (parts / 2.0**64)).astype(np.int64).clip(0, parts - 1)
                    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                    ends = np.append(cuts[1:], len(keys))
                    short = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(cuts), length), pa.int32()), pa.array(part[cuts], pa.int32()), pa.array(np.full(len(cuts), number)), pa.array(np.full(len(cuts), use), pa.int32()),
                        pa.array([short[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()), pa.array([_pack(n[a:b].astype(np.int32)) for a, b in zip(cuts, ends)], pa.binary()),
                    ], ["length", "part", "block", "use", "keys", "n"])

    def answer(key: tuple, rows: pa.Table) -> pa.Table:
        length, part, use = key[0], key[1], rows["use"].to_numpy()
        short = [np.frombuffer(x, np.uint8).reshape(-1, KEY_BYTES) for x in rows["keys"].to_pylist()]
        size = np.array([len(x) for x in short])
        full = np.zeros((size.sum(), 8), np.uint8)
        full[:, :KEY_BYTES] = np.concatenate(short)
        names, place = np.unique(full.view(np.uint64).ravel(), return_inverse=True)
        n = np.concatenate([_unpack(x, np.int32) for x in rows["n"].to_pylist()])
        kind = np.repeat(use, size)
        total = np.bincount(place, n * (kind != SCORED), len(names)).astype(np.int64)
        rest = np.bincount(place, n * (kind == LEARNED), len(names)).astype(np.int64)
        cuts = np.split(place, np.cumsum(size)[:-1])
        return pa.table({
            "length": pa.array(np.full(len(use) + 1, length.as_py()), pa.int32()), "part": pa.array(np.full(len(use) + 1, part.as_py()), pa.int32()),
            "block": pa.array(np.append(rows["block"].to_numpy(), -1)), "distinct": pa.array([None] * len(use) + [int((total > 0).sum()) if length.as_py() == 1 else 0], pa.int64()),
            "n": pa.array([*[_pack(total[x]) for x in cuts], None], pa.binary()),
            "rest": pa.array([*[_pack(rest[x]) if u == WEIGHED else None for x, u in zip(cuts, use)], None], pa.binary())})

    asked = blocks.select("block", "use", "names", "index", "counts_of_texts").mapInArrow(ask, "length int, part int, block long, use int, keys binary, n binary")
    return asked.groupBy("length", "part").applyInArrow(answer, "length int, part int, block long, distinct long, n binary, rest binary")


def _estimates(row: dict, totals: dict[str, int], field: str) -> tuple[np.ndarray, ...]:
    """For each word of a block: its count, its context's bucket, and the three estimates."""
    names, index, counts = np.frombuffer(row["names"], np.uint64), _unpack(row["index"], np.int32), _unpack(row["counts_of_texts"], np.int64)
    words, _, pairs, _, before, pair = _questions(names, index, counts)
    found = []
    for length, keys in ((1, words), (2, pairs)):
        own = np.zeros(len(keys), np.int64)
        own[np.argsort(keys)] = np.concatenate([_unpack(x[field], np.int64) for x in row["counts"] if x["length"] == length] or [own])
        found.append(own)
    word = found[0][index]
    context = np.append(totals["texts"], found[0])[before]
    followed = found[1][pair] / np.maximum(context, 1)
    bucket = np.ceil(np.log2(context + 1)).astype(np.int64) // 2
    return counts, word, bucket, np.stack([followed, word / max(1, totals["tokens"]), np.full(len(word), 1 / (totals["words"] + 1))], axis=1)


def _mixture(blocks: DataFrame, totals: dict[str, int]) -> np.ndarray:
    """Weights of the three estimates for each bucket of context counts."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                _, _, bucket, estimates = _estimates({c: batch[c][row].as_py() for c in batch.schema.names}, totals, "rest")
                # Words of similar estimates are one cell, which keeps their sums.
                steps = np.where(estimates[:, :2] > 0, np.round(-4 * np.log10(np.maximum(estimates[:, :2], 1e-15))), 63).astype(np.int64)
                cell, place = np.unique((bucket * 64 + steps[:, 0]) * 64 + steps[:, 1], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), pa.array(np.bincount(place).astype(float)), *[pa.array(np.bincount(place, estimates[:, k])) for k in range(2)]], ["cell", "n", "pair", "word"])

    cells = blocks.mapInArrow(tally, "cell long, n double, pair double, word double").groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("n", "pair", "word")]).toPandas()
    mixture = np.tile([0.4, 0.4, 0.2], (34, 1))
    mixture[0] = [0, 0.7, 0.3]
    for bucket, own in cells.groupby(cells["cell"] // 4096):
        n = own["n"].to_numpy()
        x = np.column_stack([own["pair"] / n, own["word"] / n, np.full(len(own), 1 / (totals["words"] + 1))])
        for _ in range(ROUNDS):
            share = x * mixture[bucket]
            share /= share.sum(axis=1, keepdims=True)
            mixture[bucket] = n @ share / n.sum()
        # A little of the equal share keeps unseen words possible.
        mixture[bucket] = 0.999 * mixture[bucket] + [0, 0, 0.001]
    return mixture


def _scores(blocks: DataFrame, docs: DataFrame, totals: dict[str, int], mixture: np.ndarray) -> DataFrame:
    """Sum up each text's log probabilities."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {c: batch[c][row].as_py() for c in batch.schema.names if c != "doc_id"}
                counts, word, bucket, estimates = _estimates(block, totals, "n")
                first = np.cumsum(counts) - counts
                added = 0.1 * (totals["words"] + 1)
                base = np.log10((word + 0.1) / (totals["tokens"] + added))
                score = np.log10((estimates * mixture[bucket]).sum(axis=1))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][row].values, pa.array(np.full(len(counts), block["use"]), pa.int32()), pa.array(counts),
                    pa.array(np.add.reduceat((word > 0).astype(np.int64), first)), pa.array(np.full(len(counts), totals["tokens"])),
                    pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(score, first))],
                    ["doc_id", "use", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.mapInArrow(total, f"doc_id {kind}, use int, n_tokens long, n_known long, train_tokens long, base_score double, score double")
