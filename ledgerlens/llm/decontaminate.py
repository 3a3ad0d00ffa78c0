"""Find benchmark passages in documents with a prefix-filtered set join.

An item is covered by windows of consecutive words. A window occurs in a document only if
all its shingles of three words do (a window of fewer words is one shingle), so joining on its rarest shingle alone (the prefix that
full containment needs) finds every occurrence. Offsets then bound where the window can
lie, and its words are compared one by one.

Null and empty texts have no words and no hits. Repeated rows and repeated ids each get
their own result. Items of fewer words than a window are one window; items without words
never match. Passages of items without an id count like all others, but no id is listed for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import BY_PUNCTUATION, gram_hashes, slices, text_bytes, text_groups, word_hashes
from ledgerlens.session import written

#: Words in a window, and in the shingles that are joined.
WINDOW_WORDS = 10
SHINGLE = 3
#: Bits of the filter that documents pass before the join. Its size is fixed: with more
#: items it lets more text through, and results stay the same.
FILTER_BITS = 1 << 23


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return doc_id, text_key, n_words, spans and items for every row of ``docs``.

    ``spans`` holds (first, length) of each window found, counted in words from 0, and
    ``items`` the ids, as sorted strings, of the items these windows belong to.
    ``text_key`` tells rows of one doc_id apart by their text.
    """
    windows = written(_windows(items, window), "benchmark_windows")
    scanned = written(_stretches(docs, windows), "benchmark_stretches")
    stretches = scanned.select("doc_id", "text_key", F.inline("stretches")).distinct()
    lengths = [n for n, in windows.select(F.least(F.size("window"), F.lit(SHINGLE))).distinct().collect()] or [SHINGLE]
    places = reduce(DataFrame.union, [stretches.select("doc_id", "text_key", "start", _shingles("words", F.lit(n))) for n in lengths])
    prefix = _rarest(windows, places)
    candidates = (
        places.join(prefix, "shingle")
        .select("doc_id", "text_key", "start", (F.col("at") - F.col("offset")).alias("from"), "item", "window")
        .filter("from >= 0")
    )
    hits = (
        candidates.join(stretches.withColumnRenamed("words", "around"), _same("doc_id", "text_key", "start")(candidates, stretches))
        .select(candidates["doc_id"], candidates["text_key"], candidates["start"], "from", "item", "window", "around")
        .filter(F.slice("around", F.col("from") + 1, F.size("window")) == F.col("window"))
        .groupBy("doc_id", "text_key")
        .agg(
            F.collect_set(F.struct((F.col("start") + F.col("from")).alias("first"), F.size("window").alias("length"))).alias("spans"),
            F.array_sort(F.collect_set("item")).alias("items"),
        )
    )
    left = scanned.select("doc_id", "text_key", "n_words")
    return left.join(hits, _same("doc_id", "text_key")(left, hits), "left").select(
        left["doc_id"], left["text_key"], "n_words",
        F.coalesce("spans", F.array().cast("array<struct<first:int,length:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie inside benchmark passages, and from which items."""
    hits = benchmark_hits(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["first"] + s["length"] - 1)))
    n_hit = F.size(F.array_distinct(covered)).cast("long")
    return hits.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that contain no benchmark window, unchanged."""
    found = benchmark_hits(docs, items).filter(F.size("spans") > 0).select("doc_id", "text_key").distinct()
    key = F.xxhash64(docs["text"])
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]) & (key == found["text_key"]), "left_anti")


def _same(*names: str):
    """Null-safe equality of columns of two tables."""
    def condition(a: DataFrame, b: DataFrame):
        tests = [a[n].eqNullSafe(b[n]) for n in names]
        out = tests[0]
        for t in tests[1:]:
            out = out & t
        return out
    return condition


def _shingles(words: str, length: Column):
    """One row per run of ``length`` words in an array that has as many, with its position: at and shingle."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
    return F.posexplode(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))).alias("at", "shingle")


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Every distinct window of every item, as word hashes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = word_hashes(*text_bytes(batch["text"]), BY_PUNCTUATION)
            words, ends = words.view(np.int64), np.cumsum(counts)
            names, found = [], []
            for name, end, n in zip(batch["item"].to_pylist(), ends, counts):
                for k in range(end - n, max(end - n, end - window) + 1) if n else ():
                    names.append(name)
                    found.append(words[k:min(k + window, end)])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.list_(pa.int64()))], ["item", "window"])

    return (
        items.filter("text is not null")
        .select(F.col("item_id").cast("string").alias("item"), "text")
        .mapInArrow(cut, "item string, window array<long>").distinct()
    )


def _rarest(windows: DataFrame, places: DataFrame) -> DataFrame:
    """Each window with its rarest shingle in the documents and that shingle's offset."""
    known = places.groupBy("shingle").count()
    cut = windows.select("item", "window", _shingles("window", F.least(F.size("window"), F.lit(SHINGLE))))
    return (
        cut.join(known, "shingle")
        .groupBy("item", "window").agg(F.min(F.struct("count", "at", "shingle")).alias("least"))
        .select("item", "window", F.col("least.at").alias("offset"), F.col("least.shingle").alias("shingle"))
    )


def _stretches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Count each text's words and keep the stretches where shingles may belong to a window."""
    sizes = windows.agg(F.min(F.size("window"))).first()[0]
    if sizes is None:
        shortest, tables = 1, {}
    else:
        shortest, tables = sizes, _filters(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            for low, high in text_groups(np.diff(offsets), 1 << 22):
                own = offsets[low:high + 1]
                words, counts = word_hashes(data[own[0]:own[-1]], own - own[0], BY_PUNCTUATION)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][low:high], batch["text_key"][low:high], pa.array(counts, pa.int32()), _live(words, counts, tables, shortest)],
                    ["doc_id", "text_key", "n_words", "stretches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        scan, f"doc_id {kind}, text_key long, n_words int, stretches array<struct<start:int,words:array<long>>>")


def _filters(windows: DataFrame) -> dict[int, np.ndarray]:
    """For shingles of 1 to 3 words: which hash values occur in windows, as bits."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, slot = [], []
            for window in batch["window"]:
                words = window.values.to_numpy().view(np.uint64)
                k = min(SHINGLE, len(words))
                found = gram_hashes(words, k) % np.uint64(FILTER_BITS)
                slot += found.tolist()
                size += [k] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(size, pa.int32()), pa.array(slot, pa.int32())], ["size", "slot"])

    tables: dict[int, np.ndarray] = {}
    rows = windows.select("window").mapInArrow(slots, "size int, slot int").distinct().toPandas()
    for size, part in rows.groupby("size"):
        bits = np.zeros(FILTER_BITS, bool)
        bits[part["slot"].to_numpy()] = True
        tables[int(size)] = np.packbits(bits, bitorder="little")
    return tables


def _live(words: np.ndarray, counts: np.ndarray, tables: dict[int, np.ndarray], shortest: int) -> pa.Array:
    """Stretches of words that shingles in the filters cover, of a window's length at least."""
    ends = np.cumsum(counts)
    cover = np.zeros(len(words) + 1, np.int32)
    for size, bits in tables.items():
        slot = gram_hashes(words, size) % np.uint64(FILTER_BITS)
        at = np.flatnonzero(bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
        at = at[at + size <= ends[np.searchsorted(ends, at, side="right")]]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + size, -1)
    live = np.cumsum(cover[:-1]) > 0
    first = live.copy()
    first[1:] &= ~live[:-1]
    heads = (ends - counts)[counts > 0]
    first[heads] = live[heads]
    begin = np.flatnonzero(first)
    own = np.searchsorted(ends, begin, side="right")
    gaps = np.append(np.flatnonzero(~live), len(words))
    end = np.minimum(gaps[np.searchsorted(gaps, begin)], ends[own]) if len(begin) else begin
    long = end - begin >= shortest
    begin, end, own = begin[long], end[long], own[long]
    inner = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
    take = np.repeat(begin - inner[:-1], end - begin) + np.arange(inner[-1])
    rows = pa.StructArray.from_arrays(
        [pa.array(begin - (ends - counts)[own], pa.int32()), pa.ListArray.from_arrays(pa.array(inner), pa.array(words[take].view(np.int64)))],
        ["start", "words"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(len(counts) + 1)), pa.int32()), rows)
