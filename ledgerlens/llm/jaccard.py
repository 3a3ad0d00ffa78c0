"""Groups of near-duplicate texts: an exact Jaccard join over sets of word n-grams.

Sets are compared only inside tiles. A tile belongs to a band of set sizes: two similar
sets of a band differ in at most d shingles, so of d + 1 parts that the shingles are dealt
to, one part is equal in both. The tile's key is the band with the content of one part.

In a tile, each set has a bitmap that holds the parity of its hashed shingles. The bits in
which two bitmaps differ bound the overlap of the sets from above, and only pairs that can
still reach the threshold have their sorted shingle arrays intersected.

Links are followed in three passes. The first compares each set with its most similar one in
some tiles, which joins most groups. The second does so in all tiles, with the most similar
set of another group, which joins the parts of large groups. The third takes all tiles and
every pair whose sets are not in one group yet, so no link between groups is missed and a
group of copies never costs all its pairs.

A text with fewer words than a shingle counts as one shingle. Null texts and texts without
words have an empty set and stay alone. Repeated rows and ids are all kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.components import components
from ledgerlens.llm.shingles import set_key, shingle_arrays, text_sets, verified
from ledgerlens.llm.words import mix, slices
from ledgerlens.session import written

#: Upper end of each band as a multiple of its lower end.
BAND = 1.5
#: One tile in so many is compared in the first pass.
FIRST_TILES = 8
#: Sets of a tile that are compared at a time; larger tiles are cut into pairs of blocks.
BLOCK = 4096


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, text_key, n_shingles and component: the smallest doc_id that links reach.
    ``text_key`` tells rows of one doc_id apart by their text.
    """
    rows = written(_sets(docs, words), "jaccard_sets")
    sets = rows.filter("n_shingles > 0").groupBy("set_key").agg(F.first("n_shingles").alias("size"), F.first("bits").alias("bits"))
    tiles = written(_tiles(docs, words, percent), "jaccard_tiles")

    def linked(members: DataFrame, best: bool) -> DataFrame:
        pairs = written(_candidates(members, sets, percent, best), "jaccard_pairs")
        return written(verified(pairs, written(shingle_arrays(docs, words, pairs), "jaccard_shingles"), percent), "jaccard_links")

    some = tiles.filter(F.pmod("tile", F.lit(FIRST_TILES)) == 0).withColumn("root", F.col("set_key"))
    links = linked(some, True)
    groups = written(components(links), "jaccard_groups")
    own = Window.partitionBy("tile")
    for best in (True, False):
        known = tiles.join(groups, tiles["set_key"] == groups["node"], "left").select(tiles["*"], F.coalesce("root", "set_key").alias("root"))
        mixed = known.withColumns({"low": F.min("root").over(own), "high": F.max("root").over(own)}).filter("low < high").drop("low", "high")
        links = links.union(linked(mixed, best))
        groups = written(components(links), "jaccard_groups")

    rows = rows.drop("bits").join(groups, rows["set_key"] == groups["node"], "left").withColumn("root", F.coalesce("root", "set_key")).drop("node")
    first = rows.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "root", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document under 4-word shingles and a similarity of 85 percent."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), 4, 85)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of near duplicates, unchanged: the one with the smallest doc_id.

    If several texts share this id, the one with the smallest hash stays, and of rows that
    repeat both id and text any one stays. Texts without words are no duplicates and all stay.
    """
    groups = near_duplicates(docs, words, percent).withColumn("id_key", F.xxhash64("doc_id"))
    found = groups.filter("n_shingles > 0").groupBy("component").agg(F.min(F.struct("doc_id", "text_key", "id_key")).alias("one"))
    kept = found.select("one.id_key", "one.text_key", F.lit(True).alias("single")).union(
        groups.filter("n_shingles = 0").select("id_key", "text_key", F.lit(False)).distinct())
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"))
    # Rows meet on the same keys in the join and in the window, so texts move once.
    copy = F.row_number().over(Window.partitionBy("id_key", "text_key").orderBy("text_key"))
    return rows.join(kept, ["id_key", "text_key"]).withColumn("copy", copy).filter("copy = 1 or not single").select("row.*")


def _bands() -> np.ndarray:
    """Lower ends of the size bands."""
    ends = [1]
    while ends[-1] < 1 << 31:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND)))
    return np.array(ends)


def _bitmap(shingles: np.ndarray) -> bytes:
    """Parities of the shingles' hashes in about twice as many bits as there are shingles."""
    width = 64 << max(0, int(2 * len(shingles) - 1).bit_length() - 6)
    slots = (mix(shingles) & np.uint64(width - 1)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=width) & 1).astype(bool), bitorder="little").tobytes()


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            size, key, bits = [], [], []
            for s in text_sets(batch["text"], words):
                size.append(len(s))
                key.append(set_key(s) if len(s) else None)
                bits.append(_bitmap(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(size, pa.int64()), pa.array(key, pa.int64()), pa.array(bits, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_key", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        scan, f"doc_id {kind}, text_key long, n_shingles long, set_key long, bits binary")


def _parts(shingles: np.ndarray, bands: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """Tile keys of one set, for its own band and, if larger sets can be similar, the next ones."""
    size, total = len(shingles), np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    band = int(np.searchsorted(bands, size, side="right")) - 1
    while band < len(bands) - 1 and percent * int(bands[band]) <= 100 * size:
        most = (100 - percent) * 2 * (int(bands[band + 1]) - 1) // (100 + percent)
        if most:
            spare = 1 + most // 16
            n = most + 1 + spare
            edges = np.searchsorted(shingles, (np.arange(1, n, dtype=np.float64) * (2.0**64 / n)).astype(np.uint64))
            edges = np.concatenate([[0], edges, [size]])
            keys = mix(total[edges[1:]] - total[edges[:-1]] + mix(np.arange(n, dtype=np.uint64) + np.uint64(band << 32)))
            full = edges[1:] > edges[:-1]
            # At least spare + 1 parts agree; with fewer empty ones, a part that agrees has shingles.
            yield keys[full] if n - full.sum() <= spare else keys
        band += 1


def _tiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Members of all tiles with two different sets or more: tile, members, set_key."""
    bands = _bands()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen, tiles, keys = set(), [], []
            for s in text_sets(batch["text"], words):
                if len(s) and (key := set_key(s)) not in seen:
                    seen.add(key)
                    for part in _parts(s, bands, percent):
                        tiles.append(part)
                        keys.append(np.full(len(part), key))
            if tiles:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(tiles).view(np.int64)), pa.array(np.concatenate(keys))], ["tile", "set_key"])

    own = Window.partitionBy("tile")
    dealt = docs.select("text").mapInArrow(deal, "tile long, set_key long")
    shared = dealt.withColumns({"low": F.min("set_key").over(own), "high": F.max("set_key").over(own), "members": F.count("*").over(own)})
    return shared.filter("low < high").select("tile", "members", "set_key").distinct()


def _candidates(tiles: DataFrame, sets: DataFrame, percent: int, best: bool) -> DataFrame:
    """Pairs of sets of different roots that their bitmaps let pass; with ``best``, one for each set and tile."""
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    cut = tiles.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cut = cut.select(
        F.when(F.col("blocks") == 1, F.col("tile")).otherwise(F.xxhash64("tile", F.least("own", "other"), F.greatest("own", "other"))).alias("tile"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"), "set_key", "root")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            table = pa.concat_tables([pa.Table.from_batches([b]) for b in (rest, batch) if b is not None]) if rest or batch else None
            if table is None or not table.num_rows:
                continue
            rows = table.combine_chunks().to_batches()[0]
            tile = rows["tile"].to_numpy()
            end = len(tile) if batch is None else int(np.searchsorted(tile, tile[-1]))
            rest = rows.slice(end) if end < len(tile) else None
            if end:
                a, b = _close(rows.slice(0, end), percent, best)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return cut.join(sets, "set_key").repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long").distinct()


def _close(rows: pa.RecordBatch, percent: int, best: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs inside each tile that can reach the threshold."""
    tile, side, key, root, size = (rows[c].to_numpy() for c in ("tile", "side", "set_key", "root", "size"))
    bits = rows["bits"].to_pylist()
    first = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
    width = np.array([len(b) for b in bits])
    common = np.repeat(np.minimum.reduceat(width, first), np.diff(np.append(first, len(tile))))
    found_a, found_b = [], []
    for w in np.unique(common):
        own = np.flatnonzero(common == w)
        # Halving a bitmap adds the parities of slots that become one.
        maps = np.stack([np.bitwise_xor.reduce(np.frombuffer(bits[i], np.uint64).reshape(-1, w // 8), axis=0) for i in own])
        nearest, partner = np.full(len(own), np.inf), np.full(len(own), -1)
        at, step = np.arange(len(own)), 1
        while len(at := at[at + step < len(own)]) and len(at := at[tile[own[at]] == tile[own[at + step]]]):
            i, j = own[at], own[at + step]
            test = (root[i] != root[j]) & ((side[i] == 0) | (side[i] != side[j]))
            x, y = at[test], at[test] + step
            apart = np.bitwise_count(maps[x] ^ maps[y]).sum(axis=1, dtype=np.int64)
            both = size[own[x]] + size[own[y]]
            near = (100 - percent) * both >= (100 + percent) * apart
            x, y, share = x[near], y[near], apart[near] / both[near]
            if best:
                better = share < nearest[y]
                nearest[y[better]], partner[y[better]] = share[better], x[better]
            else:
                found_a.append(key[own[x]])
                found_b.append(key[own[y]])
            step += 1
        if best:
            has = np.flatnonzero(partner >= 0)
            found_a.append(key[own[has]])
            found_b.append(key[own[partner[has]]])
    none = [np.empty(0, np.int64)]
    return np.concatenate(found_a or none), np.concatenate(found_b or none)
