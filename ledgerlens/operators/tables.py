"""Table maintenance: reloads, validated appends, merges, surrogate keys, drift.

Parquet tables cannot be updated in place, so every maintenance operator
returns a new DataFrame, and writers replace whole date partitions. A reload
of one date rewrites only that partition's folder, which makes reruns
idempotent and leaves every other date untouched.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.functions.columns import is_true
from ledgerlens.operators.relational import ranged_row_number
from ledgerlens.session import written


def partition_dir(table_path: str, column: str, value) -> str:
    """Folder of one Hive-style partition ``column=value`` under ``table_path``."""
    return os.path.join(table_path, f"{column}={value}")


def write_partitioned(df: DataFrame, table_path: str, column: str | Sequence[str]) -> None:
    """Write ``df`` partitioned by ``column`` (one or several), replacing only
    the partitions present in ``df``.

    Rows are first brought together by the partition columns, so few tasks write
    each partition. Adaptive execution splits a large partition by its size.
    """
    columns = [column] if isinstance(column, str) else list(column)
    (
        df.hint("rebalance", *columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(table_path)
    )


def replace_snapshot(table_path: str, rows: DataFrame, as_of, date_col: str = "fic_mis_date") -> None:
    """Idempotent reload of one date: the partition for ``as_of`` becomes exactly ``rows``.

    Rows must all belong to ``as_of``; the date column is carried by the folder name. They are
    written apart first, and take the old partition's place only when they are complete, so a
    job that fails leaves the old date readable. An empty ``rows`` clears the date, and a rerun
    gives the same table.
    """
    rows = written(rows, "snapshot_rows")
    bad = rows.filter(~F.col(date_col).eqNullSafe(F.lit(as_of))).limit(1).count()
    if bad:
        raise ValueError(f"reload rows for {as_of} contain other dates")
    if rows.isEmpty():
        rows.drop(date_col).write.mode("overwrite").parquet(partition_dir(table_path, date_col, as_of))
    else:
        write_partitioned(rows, table_path, date_col)


def read_partitioned(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """Read a partitioned table written by these helpers with its full schema."""
    return spark.read.schema(schema).option("basePath", table_path).parquet(table_path)


def complete_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Versions of the table at ``table_path`` whose writing has ended, ascending."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/version=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found or [])


def write_version(rows: DataFrame, table_path: str, version: int) -> None:
    """Write ``rows`` as one version; a repeated write replaces that version alone."""
    rows.write.mode("overwrite").parquet(partition_dir(table_path, "version", version))


def read_versions(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """All complete versions of a table, with the column ``version``."""
    folders = [partition_dir(table_path, "version", version) for version in complete_versions(spark, table_path)]
    full = StructType([*schema.fields, StructField("version", LongType())])
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table_path).parquet(*folders)


def label_rejects(
    rows: DataFrame,
    checks: Sequence[tuple[str, Column]],
    key: Sequence[str] | None = None,
    duplicate_reason: str = "duplicate_key",
) -> DataFrame:
    """Adds ``reasons`` (ordered array of failed checks) and ``loaded``.

    ``checks`` are ``(reason, failing condition)`` pairs evaluated in order.
    With ``key``, every row of a key that occurs more than once (exact repeats
    included, NULLs equal) also gets ``duplicate_reason``.
    """
    reasons = [F.when(is_true(cond), F.lit(reason)) for reason, cond in checks]
    out = rows
    if key:
        counts = rows.groupBy(*[F.col(k).alias(f"_dup_{k}") for k in key]).agg(F.count(F.lit(1)).alias("_dup_n")).filter("_dup_n > 1")
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_dup_{k}")) for k in key])
        out = rows.join(counts, same, "left").drop(*[f"_dup_{k}" for k in key])
        reasons.append(F.when(F.col("_dup_n").isNotNull(), F.lit(duplicate_reason)))
    out = out.withColumn("reasons", F.array_compact(F.array(*reasons)))
    out = out.withColumn("loaded", F.size("reasons") == 0)
    return out.drop("_dup_n") if key else out


class RejectLimitExceeded(RuntimeError):
    """Raised when a load diverts more rows than its reject limit allows."""


def append_with_rejects(
    labelled: DataFrame,
    load: int,
    target_path: str,
    rejects_path: str,
    limit: int | None,
    target_cols: Sequence[str],
) -> DataFrame:
    """Load valid rows, divert the rest, fail above ``limit`` rejects.

    ``labelled`` comes from :func:`label_rejects`. It is written once to the shared folder, the
    rejects are counted there, and only if the count is within the limit do the valid rows
    become version ``load`` of the target, and the rejects, with reasons, that of the reject
    table. Repeating a load replaces its own versions alone, so a stop between the two writes
    loads no row twice. Above the limit nothing is loaded. Returns the staged rows;
    :func:`read_versions` reads both tables.
    """
    staged = written(labelled, "labelled_rows")
    n_rejects = staged.filter(~F.col("loaded")).count()
    if limit is not None and n_rejects > limit:
        raise RejectLimitExceeded(f"{n_rejects} rejects exceed the limit of {limit}")
    write_version(staged.filter(F.col("loaded")).select(*target_cols), target_path, load)
    write_version(staged.filter(~F.col("loaded")), rejects_path, load)
    return staged


def merge_update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    set_cols: Sequence[str],
) -> DataFrame:
    """``MERGE ... WHEN MATCHED THEN UPDATE``: matched rows take the source values.

    Source values overwrite even when NULL; unmatched target rows are
    unchanged. A source with a repeated key is rejected, as the merge would be
    ambiguous.
    """
    dup = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("merge source has repeated keys")
    src = source.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        F.lit(True).alias("_s_hit"),
        *[F.col(c).alias(f"_s_{c}") for c in set_cols],
    )
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_s_{k}"))
    out = target.join(src, cond, "left")
    hit = is_true(F.col("_s_hit"))
    out = out.withColumns(
        {c: F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)) for c in set_cols}
    )
    return out.select(*target.columns)


def merge_insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[tuple[str, str]]
) -> DataFrame:
    """Distinct source rows whose key is absent from the target (to be appended).

    ``keys`` pairs (source column, target column). A NULL target key matches
    nothing, so it never blocks an insert (an anti join, not ``NOT IN``).
    """
    t = target.select(*[F.col(tk).alias(f"_t_{i}") for i, (_, tk) in enumerate(keys)]).filter(
        F.col("_t_0").isNotNull()
    ).distinct()
    cond = F.lit(True)
    for i, (sk, _) in enumerate(keys):
        cond = cond & (F.col(sk) == F.col(f"_t_{i}"))
    return source.distinct().join(t, cond, "left_anti")


def publish_run(
    sources: Sequence[tuple[DataFrame, Mapping[str, Column]]],
    run_key: int,
    run_col: str = "n_run_skey",
) -> DataFrame:
    """Map working tables onto one schema and stamp the run key.

    Each source is ``(df, {output column: expression})``; missing columns
    become NULL and all rows are kept.
    """
    out = None
    for df, mapping in sources:
        part = df.select(F.lit(run_key).cast("bigint").alias(run_col),
                         *[e.alias(n) for n, e in mapping.items()])
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def assign_keys(
    dim: DataFrame,
    codes: DataFrame,
    code_col: str,
    key_col: str,
) -> DataFrame:
    """Surrogate keys for unseen codes, continuing after the largest existing key.

    New codes (distinct, non-NULL, absent from ``dim``) are numbered densely
    in ascending binary order of the code. The numbering is a global row
    number computed by range partitions, never in a
    single-partition window.
    """
    existing = dim.select(code_col).filter(F.col(code_col).isNotNull())
    new = (
        codes.select(code_col)
        .filter(F.col(code_col).isNotNull())
        .distinct()
        .join(existing, code_col, "left_anti")
    )
    max_key = dim.agg(F.max(key_col)).first()[0] or 0
    numbered = ranged_row_number(new, [], [F.col(code_col)], "_rn").select(
        code_col, (F.lit(max_key) + F.col("_rn")).cast("bigint").alias(key_col)
    )
    return dim.select(code_col, key_col).unionByName(numbered)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The row with the largest ``order`` per key (ties by the remaining columns).

    A single aggregate of ``max(struct(order..., rest...))`` with partial
    aggregation before the shuffle, so a key with many versions is reduced
    map-side.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def incremental_scope(
    loads: DataFrame,
    changed: DataFrame,
    default_list: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Latest load of each key, restricted on incremental runs to the listed keys.

    When ``changed`` is empty the ``default_list`` is used instead. Only loads
    of listed keys are compared.
    """
    has_changes = changed.limit(1).count() > 0
    listed = changed if has_changes else default_list
    return latest_per_key(loads.join(listed.select(*keys).distinct(), list(keys), "left_semi"), keys, order)


def column_catalog(df: DataFrame, table: str, spark: SparkSession) -> DataFrame:
    """The ``(table_name, column_name, data_type)`` rows describing ``df``'s schema."""
    rows = [(table, f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def schema_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes between two column catalogs ``(table_name, column_name, data_type)``.

    Tables added or dropped are reported once (their columns are not listed);
    columns of tables present in both are added, removed or retyped.
    Nullability is not compared. Names are compared case-insensitively after
    trimming and reported as spelled in the new catalog (else the old one).
    """

    def norm(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.upper(F.trim("table_name")).alias("t"),
            F.upper(F.trim("column_name")).alias("c"),
            F.col("table_name").alias(f"{side}_table"),
            F.col("column_name").alias(f"{side}_column"),
            F.lower(F.trim("data_type")).alias(f"{side}_type"),
        )

    o, n = norm(old, "old"), norm(new, "new")
    ot = o.groupBy("t").agg(F.min("old_table").alias("old_name"))
    nt = n.groupBy("t").agg(F.min("new_table").alias("new_name"))
    tables = ot.join(nt, "t", "full_outer")
    table_changes = tables.filter(F.col("old_name").isNull() | F.col("new_name").isNull()).select(
        F.when(F.col("old_name").isNull(), F.lit("table_added")).otherwise(F.lit("table_dropped")).alias("kind"),
        F.coalesce("new_name", "old_name").alias("table_name"),
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("old_type"),
        F.lit(None).cast("string").alias("new_type"),
    )
    both = tables.filter(F.col("old_name").isNotNull() & F.col("new_name").isNotNull()).select("t")
    cols = o.join(both, "t", "left_semi").join(
        n.join(both, "t", "left_semi"), ["t", "c"], "full_outer"
    )
    kind = (
        F.when(F.col("old_type").isNull(), F.lit("column_added"))
        .when(F.col("new_type").isNull(), F.lit("column_removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("column_retyped"))
    )
    col_changes = cols.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "kind",
        F.coalesce("new_table", "old_table").alias("table_name"),
        F.coalesce("new_column", "old_column").alias("column_name"),
        "old_type",
        "new_type",
    )
    return table_changes.unionByName(col_changes)


def fingerprint(text: Column, length: int = 16) -> Column:
    """First ``length`` lower-case hex digits of SHA-256 of the UTF-8 text."""
    return F.substring(F.sha2(text, 256), 1, length)


def changed_sources(
    current: DataFrame, index: DataFrame, key: str = "file_path", fp: str = "fingerprint"
) -> DataFrame:
    """Status of every document against a previous fingerprint index.

    ``current`` carries ``key`` and the current ``fingerprint``; ``index``
    carries ``key`` and the stored one. Status is ``new``, ``changed``,
    ``unchanged`` or ``deleted`` (only in the index, fingerprint NULL).
    """
    c = current.select(key, F.col(fp).alias("_cur"))
    i = index.select(key, F.col(fp).alias("_old"))
    j = c.join(i, key, "full_outer")
    status = (
        F.when(F.col("_cur").isNull() & F.col("_old").isNotNull(), F.lit("deleted"))
        .when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_cur") != F.col("_old"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(key, status.alias("status"), F.col("_cur").alias(fp))


def refresh_index(index: DataFrame, status: DataFrame, key: str = "file_path", fp: str = "fingerprint") -> DataFrame:
    """The index after a refresh: new and changed fingerprints upserted, deleted removed."""
    keep = index.join(
        status.filter(F.col("status").isin("new", "changed", "deleted")).select(key), key, "left_anti"
    )
    upserts = status.filter(F.col("status").isin("new", "changed")).select(key, fp)
    return keep.select(key, fp).unionByName(upserts)
