"""Near-duplicate texts by a Hamming join of MinHash signatures.

A text's set of word n-grams gets a signature of 128 one-byte MinHash values. Two sets agree
at each place about as often as their Jaccard similarity says, so similar sets differ at few
places: ``furthest`` gives the distance that a pair at the threshold exceeds once in 100,000.

All pairs within this distance are found by pigeonhole. Signatures are cut into so many chunks
that one of them has at most one error in every such pair. For each chunk, one place at a
time is left out, and sets that agree in the rest meet in a tile. Tiles with the same members
count once.

Links are followed in two passes. First every set takes the nearest of the sets before it that
it meets in small blocks of some tiles, which costs little in a tile of any size and joins
most groups. Then all pairs within the distance that are not in one group yet are taken, each
in the first tile where it meets. A bitmap with the parities of a set's hashes tells how many
n-grams two sets differ in at least, which rules out most pairs below the threshold. Every
link is confirmed on the full sets.

A text with fewer words than an n-gram counts as one. Null texts and texts without words have
an empty set and stay alone. Repeated rows and ids are all kept; no rows give no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.components import components
from ledgerlens.llm.shingles import set_key, shingle_arrays, text_sets, verified
from ledgerlens.llm.words import mix, slices, whole_groups
from ledgerlens.session import written

#: Places of a signature, and bytes of the bitmap behind it.
PLACES, PARITIES = 128, 128
#: In the first pass, one tile in so many is compared, in blocks of so many sets.
FIRST_TILES, FIRST_BLOCK = 4, 256
#: In the second pass, larger tiles are cut into pairs of blocks of so many sets.
BLOCK = 4096

_FACTORS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def furthest(percent: int, missed: float = 1e-5) -> int:
    """Places at which signatures may differ, so that a pair of this similarity is ``missed`` so seldom."""
    differ, rest, places = (100 - percent) / 100, 1.0, -1
    while rest > missed:
        places += 1
        rest -= comb(PLACES, places) * differ**places * (1 - differ)**(PLACES - places)
    return places


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component: the smallest doc_id that links reach.
    """
    far = furthest(percent)
    rows = written(_signatures(docs, words), "minhash_signatures")
    sets = written(rows.filter("n_shingles > 0").groupBy("set_key").agg(F.first("n_shingles").alias("size"), F.first("signature").alias("signature")), "minhash_sets")
    tiles = written(_tiles(sets, far), "minhash_tiles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs, "minhash_pairs")
        return written(verified(pairs, written(shingle_arrays(docs, words, pairs), "minhash_shingles"), percent), "minhash_links")

    links = confirmed(_nearest(tiles, sets, far, percent))
    groups = written(components(links), "minhash_groups")
    more = confirmed(_all_close(tiles, groups, sets, far, percent))
    groups = written(components(links.union(more)), "minhash_groups")

    rows = rows.drop("signature").join(groups, rows["set_key"] == groups["node"], "left").withColumn("root", F.coalesce("root", "set_key"))
    first = rows.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "root", "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of every document under 4-word shingles and a similarity of 80 percent, and which document stands for it."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), 4, 80)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash bytes for each non-empty set."""
    first = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((PLACES, len(sets)), np.uint8)
    for place, factor in enumerate(_FACTORS):
        mixed = values * factor
        mixed ^= mixed >> np.uint32(16)
        mixed *= np.uint32(0x85EBCA6B)
        out[place] = np.minimum.reduceat(mixed, first) * np.uint32(0x9E3779B1) >> np.uint32(24)
    return np.ascontiguousarray(out.T)


def parities(shingles: np.ndarray) -> np.ndarray:
    """In each bit, whether an odd number of the set's hashes falls there."""
    slots = (mix(shingles) & np.uint64(8 * PARITIES - 1)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=8 * PARITIES) & 1).astype(bool))


def _chunks(far: int) -> list[np.ndarray]:
    """Places of each chunk: with two errors or more in every chunk, signatures would differ at more than ``far`` places."""
    return np.array_split(np.arange(PLACES), min(PLACES, far // 2 + 1))


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            found = list(text_sets(batch["text"], words))
            full = [s for s in found if len(s)]
            has = np.array([len(s) > 0 for s in found])
            place = pa.array(np.cumsum(has) - 1, mask=~has)
            keys = pa.array([set_key(s) for s in full], pa.int64())
            codes = pa.array([x.tobytes() + parities(s).tobytes() for x, s in zip(signatures(full), full)] if full else [], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(s) for s in found], pa.int64()), keys.take(place), codes.take(place)], ["doc_id", "n_shingles", "set_key", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_shingles long, set_key long, signature binary")


def _tiles(sets: DataFrame, far: int) -> DataFrame:
    """Members of all tiles with several sets: tile, members, least (the smallest key in it), set_key and places.

    ``places`` has a bit for each place that was left out in a tile with these members.
    """
    chunks = _chunks(far)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            codes = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(len(batch), PLACES + PARITIES)[:, :PLACES]
            # A chunk without one place is the sum of its places, each hashed with its position, minus that one.
            hashed = mix(codes.astype(np.uint64) + np.arange(1, PLACES + 1, dtype=np.uint64) * np.uint64(1 << 8))
            tiles = np.concatenate([mix(hashed[:, own].sum(axis=1, keepdims=True) - hashed[:, own] + own.astype(np.uint64)) for own in chunks], axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tiles.ravel().view(np.int64)), pa.array(np.repeat(batch["set_key"].to_numpy(), PLACES)), pa.array(np.tile(np.arange(PLACES, dtype=np.int16), len(batch)))],
                ["tile", "set_key", "place"])

    own = Window.partitionBy("tile")
    shared = sets.select("set_key", "signature").mapInArrow(deal, "tile long, set_key long, place short").withColumns({
        "least": F.min("set_key").over(own), "most": F.max("set_key").over(own), "members": F.count("*").over(own),
        "all": F.bit_xor(F.xxhash64("set_key")).over(own)})
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % 64)
    halves = [F.bit_or(F.when(F.floor(F.col("place") / 64) == half, bit).otherwise(F.lit(0).cast("long"))) for half in (0, 1)]
    return shared.filter("least < most").groupBy(F.xxhash64("all", "members", "least", "most").alias("tile"), "members", "least", "set_key").agg(F.array(*halves).alias("places"))


def _nearest(tiles: DataFrame, sets: DataFrame, far: int, percent: int) -> DataFrame:
    """For each set, the nearest set with a smaller key that it meets in some tiles: a, b."""
    blocks = F.ceil(F.col("members") / FIRST_BLOCK).cast("int")
    # The smallest set of a tile is in all its blocks, so that they hang together.
    own = F.when(F.col("set_key") == F.col("least"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64("tile", "set_key"), blocks).cast("int")))
    some = tiles.filter(F.pmod("tile", F.lit(FIRST_TILES)) == 0).select("tile", F.explode(own).alias("block"), "set_key")
    some = some.select(F.xxhash64("tile", "block").alias("tile"), F.lit(0).alias("side"), "set_key", F.col("set_key").alias("root"), F.lit(None).cast("array<long>").alias("places"))
    found = _close(some, sets, far, percent, True).groupBy("b").agg(F.min(F.struct("apart", "a")).alias("one"))
    return found.select("one.a", "b")


def _all_close(tiles: DataFrame, groups: DataFrame, sets: DataFrame, far: int, percent: int) -> DataFrame:
    """All pairs of sets within the distance that are in different groups: a, b."""
    own = Window.partitionBy("tile")
    known = tiles.join(groups, tiles["set_key"] == groups["node"], "left").select("tile", "members", "set_key", "places", F.coalesce("root", "set_key").alias("root"))
    mixed = known.withColumns({"low": F.min("root").over(own), "high": F.max("root").over(own)}).filter("low < high")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    mixed = mixed.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("set_key"), blocks).cast("int"))
    cut = mixed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # A set meets its own block once, and every other block in a tile of the two.
    cut = cut.select(F.xxhash64("tile", F.least("own", "other"), F.greatest("own", "other")).alias("tile"),
                     F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"), "set_key", "root", "places")
    return _close(cut, sets, far, percent, False).select("a", "b").distinct()


def _close(members: DataFrame, sets: DataFrame, far: int, percent: int, nearest: bool) -> DataFrame:
    """Pairs of different roots within each tile that differ at most ``far`` places: a < b, apart.

    With ``nearest``, only the nearest partners of b; else each pair in its first tile.
    """
    chunks = _chunks(far)
    starts, chunk = [c[0] for c in chunks], np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "tile"):
            tile, side, key, root, size = (rows[c].to_numpy() for c in ("tile", "side", "set_key", "root", "size"))
            codes = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8).reshape(len(rows), PLACES + PARITIES)
            codes, bits = codes[:, :PLACES], np.ascontiguousarray(codes[:, PLACES:]).view(np.uint64)
            places = None if nearest else rows["places"].flatten().to_numpy().view(np.uint64).reshape(-1, 2)
            for x, y in _meetings(tile, root):
                fits = (root[x] != root[y]) & ((side[x] == 0) | (side[x] != side[y]))
                fits &= 100 * np.minimum(size[x], size[y]) >= percent * np.maximum(size[x], size[y])
                x, y = x[fits], y[fits]
                least = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=1, dtype=np.int64)
                fits = (100 - percent) * (size[x] + size[y]) >= (100 + percent) * least
                x, y = x[fits], y[fits]
                errors = codes[x] != codes[y]
                apart = np.count_nonzero(errors, axis=1)
                near = apart <= far
                if not nearest:
                    # The pair meets wherever the chunk has no error but at the place left out.
                    meets = np.add.reduceat(errors, starts, axis=1, dtype=np.int16)[:, chunk] == errors
                    first = meets.argmax(axis=1)
                    near &= (places[x, first // 64] >> (first % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
                x, y, apart = x[near], y[near], apart[near]
                a, b = np.minimum(key[x], key[y]), np.maximum(key[x], key[y])
                if nearest:
                    order = np.lexsort((a, apart, b))
                    order = order[np.append(True, b[order][1:] != b[order][:-1])[:len(order)]]
                    a, b, apart = a[order], b[order], apart[order]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(apart.astype(np.int32))], ["a", "b", "apart"])

    dealt = members.join(sets, "set_key").repartition("tile").sortWithinPartitions("tile", "root")
    return dealt.mapInArrow(compare, "a long, b long, apart int")


def _meetings(tile: np.ndarray, root: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of one tile with different roots, in portions; rows are sorted by both."""
    new_tile = np.append(True, tile[1:] != tile[:-1])
    new_root = new_tile | np.append(True, root[1:] != root[:-1])
    # Each row meets the rows from the next root on, up to the end of its tile.
    starts, tiles = np.append(np.flatnonzero(new_root), len(tile)), np.append(np.flatnonzero(new_tile), len(tile))
    first, end = starts[np.cumsum(new_root)], tiles[np.cumsum(new_tile)]
    n = end - first
    total, low = np.cumsum(n), 0
    while low < len(n):
        before = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, before + (1 << 16), side="right")))
        own = n[low:high]
        yield np.repeat(np.arange(low, high), own), np.arange(own.sum()) + np.repeat(first[low:high] - np.cumsum(own) + own, own)
        low = high
