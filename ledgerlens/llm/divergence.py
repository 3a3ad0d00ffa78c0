"""How far the sources of a language differ in their words.

Words are found by chunk factorization. The text between white space is a chunk, without the
signs around its first and last letter; chunks are counted in their documents, every distinct
chunk is split into terms once, and its terms are joined back to the counts. A chunk such as
``and/or`` so costs one split however often it occurs.

A language keeps the terms that enough of its documents hold. A term's documents number at
least those of its most common chunk, and at most those of all its chunks together. Where
these bounds leave it open, the documents of the term are told apart and counted.

Shares are whole billionths, smoothed so that a missing term has one too. Null texts,
languages and sources count as empty ones. Repeated rows are documents of their own. A
source without terms takes part with smoothed shares; a language that keeps no term has
distances of 0. No rows give no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.keyfilter import key_filter, may_hold
from ledgerlens.llm.words import BY_SPACE, slices, text_bytes, text_groups, words
from ledgerlens.session import written

#: Terms are runs of these characters, in chunks whose A to Z are in lower case.
TERM = r"[^\x00-\x60\x7B-\x7F]+"
#: Bytes of text whose chunks are counted together, and terms that are compared together.
COUNT_BYTES, TERM_BLOCK = 1 << 23, 1024
#: Occurrences that every term has besides those that are counted.
SMOOTHING = 5

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``docs`` has text, lang and source. Returns lang, source, part, item, value and rank. In
    part ``pair``, item is another source and value the summed difference of all shares; in
    part ``term``, item is one of the ``top`` terms whose share exceeds that of the language
    most, by value.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = written(_chunks(docs).groupBy("lang", "source", "chunk").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "divergence_chunks")
    in_lang = written(counted.groupBy("lang", "chunk").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "divergence_languages")
    terms = in_lang.select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
    terms = written(terms.groupBy("chunk", "term").agg(F.count("*").alias("times")), "divergence_terms")

    bounds = in_lang.join(terms, "chunk").groupBy("lang", "term").agg(
        F.max("docs").alias("least"), F.sum("docs").alias("most"), F.sum(F.col("n") * F.col("times")).alias("in_lang"))
    bounds = written(bounds.filter(F.col("most") >= least_docs), "divergence_bounds")
    unclear = bounds.filter(F.col("least") < least_docs).select("lang", "term", "in_lang")
    counted_docs = _document_counts(docs, unclear.join(terms, "term").select("lang", "term", "chunk"))
    sure = bounds.filter(F.col("least") >= least_docs).select("lang", "term", "in_lang")
    kept = written(sure.union(unclear.join(counted_docs.filter(F.col("docs") >= least_docs), ["lang", "term"]).select("lang", "term", "in_lang")), "divergence_kept")

    # Only now are sources told apart, for the chunks that hold a kept term.
    parts = written(terms.join(kept, "term").select("lang", "chunk", "term", "times", "in_lang"), "divergence_parts")
    counts = counted.join(parts, ["lang", "chunk"]).groupBy("lang", "source", "term").agg(F.sum(F.col("n") * F.col("times")).alias("n"), F.first("in_lang").alias("in_lang"))
    counts = written(counts, "divergence_kept_counts")
    return _compared(docs.select("lang", "source").distinct(), counts, kept, top)


def document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Divergence of the sources of all documents, over terms in 30 documents of a language or more."""
    return source_divergence(spark.read.parquet(f"{base_dir}/documents.parquet"))


def _strings(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given stretches of a text buffer, with A to Z in lower case."""
    size = end - begin
    ends = np.append(0, np.cumsum(size))
    part = data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
    part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint8)
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(part)).cast(pa.string())


def _lettered(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, first byte, end and hash of each chunk that has a letter, from its first letter to its last."""
    breaks = ~BY_SPACE[data]
    breaks[offsets[:-1][offsets[:-1] < len(data)]] = True
    letters, signs = np.flatnonzero(_LETTER[data]), np.flatnonzero(~_LETTER[data] & BY_SPACE[data])
    if not len(letters):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    # A sign belongs to a chunk if nothing ends it between the letters on both sides.
    after, passed = np.searchsorted(letters, signs), np.cumsum(breaks, dtype=np.int32)
    inner = (after > 0) & (after < len(letters))
    inner[inner] = passed[letters[after[inner] - 1]] == passed[letters[after[inner]]]
    data = data.copy()
    data[signs[~inner]] = ord(" ")
    begin, end, hashes = words(data, offsets, BY_SPACE)
    return np.searchsorted(offsets, begin, side="right") - 1, begin, end, hashes[:, 0]


def _chunks(docs: DataFrame) -> DataFrame:
    """Occurrences and documents of each chunk, per source and batch of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            data, offsets = text_bytes(batch["text"])
            group = pa.StructArray.from_arrays([batch["lang"], batch["source"]], ["lang", "source"])
            kinds, owner = np.unique([f"{len(x['lang'])} {x['lang']}{x['source']}" for x in group.to_pylist()], return_index=True, return_inverse=True)[1:]
            for low, high in text_groups(np.diff(offsets), COUNT_BYTES):
                ends = offsets[low:high + 1]
                part = data[ends[0]:ends[-1]]
                text, begin, end, hashes = _lettered(part, ends - ends[0])
                if not len(text):
                    continue
                _, first, chunk = np.unique(hashes, return_index=True, return_inverse=True)
                held, n = np.unique(text * len(first) + chunk, return_counts=True)
                # Now each text's chunks are distinct, so that adding them up counts texts.
                cell, place, docs_in = np.unique(owner[low:high][held // len(first)] * len(first) + held % len(first), return_inverse=True, return_counts=True)
                names, own = _strings(part, begin[first], end[first]), kinds[cell // len(first)]
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(own)), batch["source"].take(pa.array(own)), names.take(pa.array(cell % len(first))),
                     pa.array(np.bincount(place, n, len(cell)).astype(np.int64)), pa.array(docs_in.astype(np.int64))],
                    ["lang", "source", "chunk", "n", "docs"])

    return docs.mapInArrow(count, "lang string, source string, chunk string, n long, docs long")


def _document_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How many documents hold each of ``terms`` (lang, term and each chunk with the term): lang, term, docs."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(words(*text_bytes(batch["chunk"]))[2][:, 0].view(np.int64))], ["key"])

    terms = written(terms, "divergence_unclear")
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(terms.select("chunk").mapInArrow(keys, "key long")))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            data, offsets = text_bytes(batch["text"])
            for low, high in text_groups(np.diff(offsets), COUNT_BYTES):
                ends = offsets[low:high + 1]
                part = data[ends[0]:ends[-1]]
                text, begin, end, hashes = _lettered(part, ends - ends[0])
                some = np.flatnonzero(may_hold(wanted.value, hashes))
                own = pa.array(text[some] + low)
                yield pa.RecordBatch.from_arrays([batch["lang"].take(own), batch["doc"].take(own), _strings(part, begin[some], end[some])], ["lang", "doc", "chunk"])

    held = docs.select("lang", F.monotonically_increasing_id().alias("doc"), "text").mapInArrow(find, "lang string, doc long, chunk string")
    return held.join(terms, ["lang", "chunk"]).select("lang", "term", "doc").distinct().groupBy("lang", "term").agg(F.count("*").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A smoothed share in whole billionths, from 1 on."""
    wide = "decimal(20,0)"
    return (F.lit(1) + F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (n + SMOOTHING).cast(wide), F.greatest(total + SMOOTHING * terms, F.lit(1)).cast(wide))).cast("long")


def _compared(groups: DataFrame, counts: DataFrame, kept: DataFrame, top: int) -> DataFrame:
    """Shares of all groups and languages, and how they differ."""
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = written(groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]), "divergence_groups")
    shares = written(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "terms", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q")), "divergence_shares")

    # Terms are compared in blocks, and each block knows the share of a missing term in every source.
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / TERM_BLOCK)).cast("int")
    missing = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), _share(F.lit(0), F.col("total"), F.col("terms")).alias("p"),
                            F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    cells = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block")).union(missing)

    def apart(rows: pd.DataFrame) -> pd.DataFrame:
        names, source = np.unique(rows["source"].to_numpy(object), return_inverse=True)
        has, p = rows["term"].notna().to_numpy(), rows["p"].to_numpy()
        terms, term = np.unique(rows["term"].to_numpy(object)[has], return_inverse=True)
        table = np.empty((len(names), len(terms)), np.int64)
        table[source[~has]] = p[~has][:, None]
        table[source[has], term] = p[has]
        return pd.concat([pd.DataFrame({"lang": rows["lang"].iloc[0], "source": name, "item": names, "value": np.abs(table - own).sum(axis=1)}) for name, own in zip(names, table)])

    pairs = cells.groupBy("lang", "block").applyInPandas(apart, "lang string, source string, item string, value long")
    pairs = pairs.filter("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    marks = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(marks.withColumn("rank", rank).filter(F.col("rank") <= top))
