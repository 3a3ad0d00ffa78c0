"""Even shards that keep linked documents together, by balanced label propagation.

Documents that share a ``link`` value are neighbours. In each round every document looks
at the shards of its neighbours and asks to move to the most popular one that has room;
each shard admits only the share of these moves that its quota allows. A group larger than
a shard thus fills one shard after another. At the end rows beyond a quota, and documents
without neighbours, take the slots that are still free, so that shard sizes differ by one
row at most.

Neighbours meet in counts per link and shard, never as pairs. Rows with a null link have
no neighbours; repeated rows are separate neighbours; no rows give no shards.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import written

SHARDS = 16
#: Moves end when nobody wants to move, or when the fewest open wishes so far have stood for so many rounds.
PATIENCE = 6
#: How far a shard may exceed its size while groups gather; at the end whole groups leave it again.
SLACK = 1.25


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add shard (from 0) and slot (from 0 in each shard, without gaps) to rows that have a ``link``.

    They replace columns of these names.
    """
    kept = F.struct(*[f"`{c}`" for c in docs.columns if c not in ("shard", "slot")]).alias("kept")
    rows = written(docs.select(kept, "link", F.monotonically_increasing_id().alias("row")), "shard_rows")
    shared = rows.filter("link is not null").groupBy("link").count().filter("count > 1").select("link")
    linked = rows.join(shared, "link").select("row", "link", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"))
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    settled = _propagate(written(linked, "shard_labels"), [int(q * SLACK) + 1 for q in quotas])
    return _settle(rows, settled, quotas)


def text_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into 16 shards of equal row counts; documents of equal text stay together."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("link"))
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _by_shard(values: list[float]) -> Column:
    """The value of the shard that column ``shard`` names."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("shard") + 1)


def _counts(df: DataFrame, column: str, n: int) -> list[int]:
    """Rows for each of n shards."""
    found = {r[0]: r[1] for r in df.groupBy(column).count().collect()}
    return [found.get(s, 0) for s in range(n)]


def _propagate(labels: DataFrame, quotas: list[int]) -> DataFrame:
    """Move linked documents towards their neighbours' shards while quotas allow it."""
    n = len(quotas)
    load, rates = _counts(labels, "shard", n), [1.0] * n
    fewest, since = float("inf"), 0
    for turn in count():
        # A full shard that admitted hardly anybody is closed, so that its neighbours choose another.
        open_shards = [rate > 0.05 or q - x > q // 100 for rate, q, x in zip(rates, quotas, load)]
        votes = labels.groupBy("link").agg(*[F.count_if(F.col("shard") == s).alias(f"v{s}") for s in range(n)])
        # Ties go to one shard for all members of a link, so that they meet.
        rank = [F.struct(F.col(f"v{s}").alias("votes"), F.xxhash64("link", F.lit(s)).alias("tie"), F.lit(s).alias("to")) for s in range(n)]
        liked = votes.select("link", F.array(*rank).alias("rank"))
        here = F.element_at("rank", F.col("shard") + 1)
        best = F.array_max(F.filter("rank", lambda r: F.element_at(F.array(*[F.lit(x) for x in open_shards]), r["to"] + 1)))
        wishes = labels.join(liked, "link").select("row", "link", "shard", F.when(best > here, best["to"]).alias("to"))
        wishes = written(wishes, "shard_wishes")
        moves = [[0] * n for _ in range(n)]
        for r in wishes.filter("to is not null").groupBy("shard", "to").count().collect():
            moves[r["shard"]][r["to"]] = r["count"]
        wanted = sum(map(sum, moves))
        fewest, since = (wanted, 0) if wanted < fewest else (fewest, since + 1)
        if not wanted or since == PATIENCE:
            break
        rates = _rates(moves, [q - x for q, x in zip(quotas, load)])
        draw = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        admitted = F.col("to").isNotNull() & (draw < F.element_at(F.array(*[F.lit(x) for x in rates]), F.col("to") + 1))
        labels = wishes.select("row", "link", F.when(admitted, F.col("to")).otherwise(F.col("shard")).alias("shard"))
        load = _counts(labels, "shard", n)
    return labels


def _rates(moves: list[list[int]], room: list[int]) -> list[float]:
    """The share of wished moves into each shard that fits its room and what leaves it."""
    n = len(room)
    rates = [1.0] * n
    for _ in range(100):
        leaving = [sum(m * r for m, r in zip(moves[s], rates)) for s in range(n)]
        coming = [sum(moves[i][s] for i in range(n)) for s in range(n)]
        rates = [min(rates[s], max(0.0, (room[s] + leaving[s]) / coming[s])) if coming[s] else 1.0 for s in range(n)]
    return rates


def _settle(rows: DataFrame, labels: DataFrame, quotas: list[int]) -> DataFrame:
    """Number all rows in the order of shard and link, and give every slot to one row."""
    n = len(quotas)
    load = _counts(labels, "shard", n)
    over = [max(0, x - q) for x, q in zip(load, quotas)]
    order = ["shard", "link", "row"]
    placed = rows.join(labels.select("row", "shard"), "row", "left").withColumn("shard", F.coalesce("shard", F.lit(n)))
    placed = written(
        placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "shard_order")
    # The upper bits of ``at`` name the partition, the lower 33 count its rows.
    part = F.shiftright("at", 33)
    before = placed.groupBy(part.alias("part")).count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    placed = placed.withColumn("part", part).join(before, "part")
    first = [0, *accumulate(load)]
    index = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) - _by_shard(first)
    # Rows beyond a quota, then those without neighbours, fill the free slots in order.
    spilled = [0, *accumulate(over)]
    pool = index + _by_shard([s - q for s, q in zip(spilled, quotas)] + [spilled[-1]])
    stays = index < _by_shard([*quotas, 0])
    free = [q - min(x, q) for x, q in zip(load, quotas)]
    starts = [0, *accumulate(free)]
    target = reduce(lambda out, s: F.when(F.col("pool") >= starts[s], F.lit(s)).otherwise(out) if free[s] else out, range(n), F.lit(0))
    placed = placed.withColumns({"index": index, "pool": pool, "stays": stays}).withColumn("target", target)
    slot = F.col("pool") + F.element_at(F.array(*[F.lit(min(x, q) - s) for x, q, s in zip(load, quotas, starts)]), F.col("target") + 1)
    return placed.select(
        "kept.*", F.when(F.col("stays"), F.col("shard")).otherwise(F.col("target")).cast("int").alias("shard"),
        F.when(F.col("stays"), F.col("index")).otherwise(slot).cast("long").alias("slot"))
