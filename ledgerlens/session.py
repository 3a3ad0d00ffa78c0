"""Session construction and the shared work folder.

Jobs that write tables (snapshot reloads, rejects, streaming sinks) write under
the folder the cluster names in ``spark.checkpoint.dir``. That folder is shared
by all executors, so written tables and checkpoints survive the loss of any
executor. A local folder is created only when the setting is unset and Spark
runs in local mode, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str = "local[*]",
    app_name: str = "ledgerlens",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared file system folder.
    When it is unset and the master is local, a fresh local folder is made and
    registered so that ``DataFrame.checkpoint()`` and written tables work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a "
            "shared folder on a cluster"
        )
    local = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root.

    The file system removes it when the session's process ends.
    """
    root = checkpoint_root(spark)
    folder = os.path.join(root, "ledgerlens", job, uuid.uuid4().hex)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def written(df: DataFrame, job: str, target: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps never recompute it.

    With ``target`` the table lasts: it becomes a new version below ``target/job``, which
    ``operators.tables.read_versions`` reads, and nothing written before is touched.

    Python functions in its plan get their rows in small batches, since an executor holds
    each batch several times: in the JVM, in the worker, and while it is sent.
    """
    spark = df.sparkSession
    folder = f"{target}/{job}/version={time.time_ns()}" if target else new_work_dir(spark, job)
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, "8m")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(BATCH_BYTES, before)
    return spark.read.schema(df.schema).parquet(folder)
