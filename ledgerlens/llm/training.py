"""What the text classifiers share: held-out rows, bounded samples, gradient steps, scoring scans."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.words import slices, text_bytes, text_groups

#: Text bytes that a scoring function gets at a time; a longer text comes alone.
SCAN_BYTES = 1 << 20
#: Characters of text that a model is trained on at most.
TRAIN_BYTES = 1 << 27


def remainder(n: int) -> Column:
    """crc32 of the doc_id as text, modulo n; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def sample(rows: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each label (all, if there are fewer), chosen by a hash of doc_id, with ``weight``.

    The weight of a row is the number of rows that it stands for.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.withColumn("weight", F.lit(1.0))
    weight = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, max(1.0, n / size))]), F.col(label))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.withColumn("weight", weight).filter(draw * F.col("weight") < 1)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """A sample of labelled texts of ``docs``: doc_id, text, y and weight. Only ``labels`` of rows that may be learned from belong here."""
    chosen = sample(labels.select("doc_id", F.col(label).alias("y")).filter("doc_id is not null").distinct(), "y", size)
    return docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")


def fitted(rows: DataFrame, fit: Callable[[pd.DataFrame], object]) -> object:
    """The model that ``fit`` makes of a sample (doc_id, text, y, weight), or None if it is empty.

    The sample is bounded, so one task trains on it, and only the model comes to the driver.
    At most TRAIN_BYTES of text are taken, in an order by hash. Equal texts count once, with
    the highest of their labels.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken, room = [], TRAIN_BYTES
        for batch in batches:
            size = batch["text"].str.len().cumsum()
            taken.append(batch[size <= room])
            room -= int(size.iloc[-1]) if len(size) else 0
        known = pd.concat(taken) if taken else pd.DataFrame({"text": []})
        if len(known):
            known = known.sort_values(["text", "y", "weight"]).drop_duplicates("text", keep="last", ignore_index=True)
            yield pd.DataFrame({"model": [pickle.dumps(fit(known))]})

    one_task = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "text")
    model = one_task.select("text", "y", "weight").mapInPandas(run, "model binary").collect()
    return pickle.loads(model[0].model) if model else None


def scored(docs: DataFrame, score: Callable[[np.ndarray, np.ndarray], list[pa.Array]], added: str) -> DataFrame:
    """Add the columns ``added`` to ``docs``, from each group's text bytes and offsets.

    They replace columns of the same names. ``text`` is left out; if it is missing, it is
    taken from a column ``row`` that holds whole rows, which stays.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in docs.schema if f.name not in [*new.names, "text"]]
    names, whole = [f.name for f in kept], "text" not in docs.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(pc.struct_field(batch["row"], "text") if whole else batch["text"])
            for low, high in text_groups(np.diff(offsets), SCAN_BYTES):
                own = offsets[low:high + 1]
                found = score(data[own[0]:own[-1]], own - own[0])
                yield pa.RecordBatch.from_arrays([*[batch[c][low:high] for c in names], *found], [*names, *new.names])

    return docs.mapInArrow(scan, StructType([*kept, *new.fields]))


def kept_rows(docs: DataFrame, score: Callable[[DataFrame], DataFrame], test: Column) -> DataFrame:
    """The rows of ``docs``, unchanged, whose ``score`` passes ``test``."""
    row = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"))
    return score(row).filter(test).select("row.*")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Adam:
    """Adaptive gradient steps on a dictionary of weight arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in slopes.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.99**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-7)
