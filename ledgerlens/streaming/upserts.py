"""Streaming upserts into versioned Parquet tables.

A file stream is processed in micro-batches with ``foreachBatch``. Each batch is reduced
(latest version per key, distinct ids, ...) and written as its own version of the table, and
a reader reduces all versions again. So a batch costs as much as its own rows, however old
they are, a batch replayed after a failure replaces its own version, and no stored row is
ever removed to make room for another. :func:`compact` folds the versions into one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators import tables as T


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def run_upsert_stream(
    stream: DataFrame, table_path: str, checkpoint_path: str, reduce: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Process everything available in ``stream`` into ``table_path``, and return the table."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, number: T.write_version(reduce(batch), table_path, number))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return reduce(T.read_versions(stream.sparkSession, table_path, stream.schema).drop("version"))


def compact(spark: SparkSession, table_path: str, target_path: str, schema: StructType, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Write all versions of a table, reduced, as the first version of a new table.

    Later batches of the stream go on with the new table; the old one stays as it is.
    """
    T.write_version(reduce(T.read_versions(spark, table_path, schema).drop("version")), target_path, 0)


def latest_version(keys: list[str], order: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Reducer keeping the row with the largest ``order`` per key."""
    return lambda df: T.latest_per_key(df, keys, order)


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def hour_of(ts: str) -> F.Column:
    return F.date_trunc("hour", F.col(ts))
