"""Texts as sets of hashed word n-grams, and the exact similarity of such sets.

A text with fewer words than an n-gram counts as one; a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.keyfilter import key_filter, may_hold
from ledgerlens.llm.words import gram_hashes, mix, slices, text_bytes, word_hashes


def text_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(texts)
    for at in range(0, len(texts), 256):
        own = offsets[at:at + 257]
        hashes, counts = word_hashes(data[own[0]:own[-1]], own - own[0])
        grams, end = gram_hashes(hashes, words), 0
        for n in counts:
            end += n
            if n >= words:
                yield np.unique(grams[end - n:end - words + 1])
            else:
                yield gram_hashes(hashes[end - n:end], int(n)) if n else grams[:0]


def set_key(shingles: np.ndarray) -> int:
    """One hash for the whole set."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def shingle_arrays(docs: DataFrame, words: int, pairs: DataFrame) -> DataFrame:
    """The sorted shingles of all sets in ``pairs``: set_key, shingles."""
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(pairs.select(F.col("a").alias("key")).union(pairs.select("b"))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = {}
            for s in text_sets(batch["text"], words):
                if len(s) and may_hold(wanted.value, np.array([key := set_key(s)]))[0]:
                    found[key] = s.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["set_key", "shingles"])

    return docs.select("text").mapInArrow(scan, "set_key long, shingles array<long>").dropDuplicates(["set_key"])


def verified(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sorted shingle arrays reach the threshold."""
    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = shingles.select(F.col("set_key").alias("a"), F.col("shingles").alias("x"))
    right = shingles.select(F.col("set_key").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(intersect, "a long, b long")
