"""Lineage jobs over the stored-routine source corpus, the task hierarchy and
the batch run log.

The corpus (``sql_sources``) holds one row per source file. These jobs turn
it into lineage tables: numbered lines, extracted statements, an inverted
table index, writer-to-reader edges between routines, dependency levels,
call paths, quoted business codes, and coverage against the task hierarchy.
Incremental jobs keep a fingerprint index and a statement store under the
session's shared work folder and only re-extract files whose text changed.
"""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators import audit
from ledgerlens.operators import lineage as L
from ledgerlens.operators import search as S
from ledgerlens.operators import tables as T
from ledgerlens.operators import reaching, variables
from ledgerlens.operators.columnflow import column_steps
from ledgerlens.operators.graphs import path_lengths
from ledgerlens.operators.statements import STATEMENT_SCHEMA, expression_branches, extract_statements, variable_values
from ledgerlens.session import checkpoint_root, new_work_dir
from ledgerlens.sources.warehouse import read_table

# Statement kinds that write their target table.
WRITE_KINDS = ["INSERT", "UPDATE", "MERGE", "DELETE"]

def _sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sql_sources")


# ---------------------------------------------------------------------------
# Corpus, statements and indexes
# ---------------------------------------------------------------------------


def source_corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line of every source file, with routine and declared schema."""
    return L.source_lines(_sources(spark, base_dir))


def extract_and_report(spark: SparkSession, sources: DataFrame, errors_path: str | None = None) -> DataFrame:
    """Statements of ``sources``; rows that failed to parse go to ``errors_path``."""
    checkpoint_root(spark)
    stmts = extract_statements(sources).checkpoint()
    if errors_path is not None:
        stmts.filter(F.col("error").isNotNull()).select("file_path", "line_start", "error").write.mode(
            "overwrite"
        ).parquet(errors_path)
    return stmts.filter(F.col("error").isNull()).drop("error")


def statement_extraction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every insert, update, merge, delete and scalar assignment with its span."""
    errors = new_work_dir(spark, "statement_errors")
    return extract_and_report(spark, _sources(spark, base_dir), errors).select(
        "file_path", "line_start", "line_end", "kind", "target", "sources", "month_guard"
    )


def _access(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.table_access(L.code_lines(_sources(spark, base_dir)))


def table_column_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-cased table name to the files and lines that write or read it."""
    return _access(spark, base_dir).select("table_name", "file_path", "line_no", "role")


def routine_lineage_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges from every routine writing a table to every routine reading it."""
    return L.lineage_edges(_access(spark, base_dir))


def routine_dependency_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth of each routine in the write-to-read graph; cycles reported last."""
    edges = L.lineage_edges(_access(spark, base_dir)).select(
        F.col("writer").alias("src"), F.col("reader").alias("dst")
    )
    routines = _sources(spark, base_dir).select(F.col("v_routine").alias("routine"))
    levels = L.dependency_levels(edges, routines)
    return L.rank_levels(levels).select("routine", "level", "in_cycle", "rank")


def literal_code_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quoted ledger and head codes per file line with their role."""
    return L.literal_index(L.code_lines(_sources(spark, base_dir))).select(
        "code", "file_path", "line_no", "role"
    )


def routine_call_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routines reachable by calls within three steps, with resolution status."""
    src = _sources(spark, base_dir)
    calls = L.call_edges(L.code_lines(src))
    known = src.select(F.col("v_routine").alias("routine"))
    return L.call_paths(calls, known, max_depth=3)


# Keywords that open a statement counted by coverage.
_STATEMENT_LINE = r"(?i)\b(INSERT\s+INTO|UPDATE|MERGE\s+INTO|DELETE\s+FROM)\b"


def corpus_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per routine: task path, file and statement counts, and coverage gaps."""
    src = _sources(spark, base_dir)
    tasks = read_table(spark, base_dir, "batch_tasks")
    per_task = tasks.groupBy(F.col("v_routine").alias("routine")).agg(
        F.min_by("path", F.struct("v_batch", "n_position")).alias("path"),
        F.count(F.lit(1)).alias("_n_tasks"),
        F.max(F.col("f_active").cast("int")).alias("_any_active"),
    )
    per_file = src.groupBy(F.col("v_routine").alias("routine")).agg(
        F.countDistinct("file_path").alias("n_files"),
        F.max(F.length("text")).alias("_longest"),
    )
    stmt_lines = (
        L.code_lines(src)
        .filter(F.col("code").rlike(_STATEMENT_LINE))
        .groupBy(F.col("v_routine").alias("routine"))
        .agg(F.count(F.lit(1)).alias("n_statements"))
    )
    out = per_task.join(per_file, "routine", "full_outer").join(stmt_lines, "routine", "left")
    return out.select(
        "routine",
        "path",
        F.coalesce("n_files", F.lit(0)).cast("int").alias("n_files"),
        F.coalesce("n_statements", F.lit(0)).cast("int").alias("n_statements"),
        (F.col("_n_tasks").isNotNull() & (F.col("_any_active") == 0)).alias("inactive"),
        F.col("_n_tasks").isNull().alias("unlisted"),
        F.col("n_files").isNull().alias("missing"),
        F.coalesce(F.col("_longest") < 50, F.lit(False)).alias("placeholder"),
    )


def similar_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suggestions for task routines that have no source file."""
    src = _sources(spark, base_dir).select(F.col("v_routine").alias("name")).distinct()
    tasks = read_table(spark, base_dir, "batch_tasks").select(F.col("v_routine").alias("name"))
    unknown = tasks.join(src, "name", "left_anti")
    return S.similar_names(unknown, src, "name", min_similarity=0.5, keep=3)


# ---------------------------------------------------------------------------
# Run log
# ---------------------------------------------------------------------------

SQL_MESSAGE = r"^Task \S+ executing: "


def harvest_logged_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """First logged SQL line of each task; later SQL messages are marked duplicate."""
    log = read_table(spark, base_dir, "run_log")
    sql_msgs = log.filter(F.col("v_task_name").isNotNull() & F.col("v_message").rlike(SQL_MESSAGE))
    sql_text = F.trim(
        F.substring_index(F.regexp_extract("v_message", r"executing: ([\s\S]*)$", 1), "\n", 1)
    )
    # Copies share their log id, so repeats are dropped after projecting to
    # the few short columns needed (the long messages are never shuffled).
    msgs = sql_msgs.select("n_log_id", "v_task_name", "d_log_ts", sql_text.alias("sql")).distinct()
    # The winner per task is found with an aggregate and joined back, so a task
    # with very many messages never sits in one window partition.
    first = msgs.groupBy("v_task_name").agg(F.min(F.struct("d_log_ts", "n_log_id")).alias("_first"))
    out = msgs.join(first, "v_task_name")
    kept = (F.col("d_log_ts") == F.col("_first.d_log_ts")) & (F.col("n_log_id") == F.col("_first.n_log_id"))
    return out.select(
        "n_log_id",
        "v_task_name",
        "sql",
        kept.alias("kept"),
        F.when(kept, F.lit(None).cast("string")).otherwise(F.lit("duplicate")).alias("reason"),
    )


def run_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last time and message count per batch run; ten latest runs per prefix."""
    # Exact repeats share their log id: counting distinct ids counts each
    # message once without shuffling the messages themselves.
    log = read_table(spark, base_dir, "run_log").select("n_log_id", "v_batch_run_id", "d_log_ts")
    runs = log.groupBy("v_batch_run_id").agg(
        F.min("d_log_ts").alias("first_ts"),
        F.max("d_log_ts").alias("last_ts"),
        F.count_distinct("n_log_id").alias("n_messages"),
    )
    prefix = F.array_join(F.slice(F.split("v_batch_run_id", "_"), 1, 3), "_")
    w = Window.partitionBy("batch_prefix").orderBy(F.col("last_ts").desc(), F.col("v_batch_run_id").desc())
    return (
        runs.withColumn("batch_prefix", prefix)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= 10)
        .select("batch_prefix", "v_batch_run_id", "first_ts", "last_ts", "n_messages")
    )


# ---------------------------------------------------------------------------
# Incremental index and statement store
# ---------------------------------------------------------------------------


def current_fingerprints(sources: DataFrame) -> DataFrame:
    return sources.select("file_path", T.fingerprint(F.col("text")).alias("fingerprint"))


# One row per source file: its fingerprint, and the version that holds its statements.
INDEX_SCHEMA = "file_path string, fingerprint string, stored_in bigint"


def _last_index(spark: SparkSession, index_path: str) -> tuple[DataFrame, int]:
    """The newest complete index, and its version."""
    last = max(T.complete_versions(spark, index_path), default=-1)
    index = T.read_versions(spark, index_path, StructType.fromDDL(INDEX_SCHEMA))
    return index.filter(F.col("version") == last).drop("version"), last


def refresh_source_index(spark: SparkSession, sources: DataFrame, index_path: str) -> DataFrame:
    """Compare current fingerprints with the index at ``index_path`` and refresh it.

    Returns ``file_path, status, fingerprint``. The refreshed index (new and
    changed fingerprints upserted, deleted files removed) becomes its next version.
    """
    checkpoint_root(spark)
    index, last = _last_index(spark, index_path)
    status = T.changed_sources(current_fingerprints(sources), index).checkpoint()
    T.write_version(T.refresh_index(index, status), index_path, last + 1)
    return status


def stored_statements(spark: SparkSession, store: str, index: DataFrame) -> DataFrame:
    """The statements of all indexed files."""
    fields = [field for field in StructType.fromDDL(STATEMENT_SCHEMA) if field.name != "error"]
    rows = T.read_versions(spark, os.path.join(store, "statements"), StructType(fields))
    current = index.select("file_path", F.col("stored_in").alias("version"))
    return rows.join(current, ["file_path", "version"], "left_semi").drop("version")


def _store_lineage(spark: SparkSession, sources: DataFrame, index: DataFrame, store: str, version: int) -> None:
    """Write the statements of files new in ``version``, then all edges, and the index last.

    Only the index makes the others count, so a run that stops before it leaves the
    store as it was, and a rerun writes the same version again.
    """
    fresh = sources.join(index.filter(F.col("stored_in") == version), "file_path", "left_semi")
    T.write_version(extract_and_report(spark, fresh), os.path.join(store, "statements"), version)
    statements = stored_statements(spark, store, index)
    writes = statements.filter(F.col("kind").isin(WRITE_KINDS)).select(F.col("file_path").alias("writer_file"), F.col("target").alias("table_name"))
    reads = statements.select(F.col("file_path").alias("reader_file"), F.explode("sources").alias("table_name"))
    T.write_version(writes.distinct().join(reads.distinct(), "table_name"), os.path.join(store, "edges"), version)
    T.write_version(index, os.path.join(store, "index"), version)


def seed_lineage_store(spark: SparkSession, sources: DataFrame, index: DataFrame, store: str) -> None:
    """Create a store holding ``index`` and the statements of the indexed files."""
    checkpoint_root(spark)
    _store_lineage(spark, sources, index.withColumn("stored_in", F.lit(0).cast("bigint")).checkpoint(), store, 0)


def refresh_lineage(spark: SparkSession, sources: DataFrame, store: str) -> DataFrame:
    """Incremental lineage build against the store at ``store``.

    Statements of new and changed files are extracted and stored as the next version; those
    of unchanged files stay where they are, and those of removed files no longer count.
    Without changes nothing is written. Returns per file: status, statement count, distinct
    written targets and distinct source tables.
    """
    checkpoint_root(spark)
    index, last = _last_index(spark, os.path.join(store, "index"))
    status = T.changed_sources(current_fingerprints(sources), index).checkpoint()
    changed = status.filter("status <> 'unchanged'")
    if not changed.isEmpty():
        upserts = changed.filter("status <> 'deleted'").select("file_path", "fingerprint", F.lit(last + 1).cast("bigint").alias("stored_in"))
        index = index.join(changed, "file_path", "left_anti").unionByName(upserts).checkpoint()
        _store_lineage(spark, sources, index, store, last + 1)

    written_target = F.when(F.col("kind").isin(WRITE_KINDS), F.col("target"))
    per_file = stored_statements(spark, store, index).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.count_distinct(written_target).alias("n_writes"),
        F.size(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("n_reads"),
    )
    return status.join(per_file, "file_path", "left").select(
        "file_path", "status", *(F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("n_statements", "n_writes", "n_reads"))
    )


# ---------------------------------------------------------------------------
# Assignments, head formulas, code owners, catalogs
# ---------------------------------------------------------------------------


def _statements(spark: SparkSession, base_dir: str) -> DataFrame:
    src = _sources(spark, base_dir)
    stmts = extract_and_report(spark, src)
    return stmts.join(src.select("file_path", "v_routine"), "file_path")


def column_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Target column, expression and class of every assignment in every routine."""
    stmts = _statements(spark, base_dir)
    out = L.column_assignments(stmts).join(stmts.select("file_path", "line_start", "v_routine"),
                                           ["file_path", "line_start"])
    return out.select("v_routine", "file_path", "line_start", "kind", "target",
                      "column_name", "expression", "assignment_class")


# Generated head merges: the head is fixed in the ON clause, each source alias
# sums one ledger or head code, and the update sets the head from one or two
# aliases.
_HEAD_IN_ON = r"(?i)V_STD_ACCT_HEAD_ID\s*=\s*'([^']+)'"
_ALIAS_CODE = r"(?i)WHEN\s+[\w$.]+\s*=\s*'([^']+)'\s+THEN\s+[\w$.]+\s+END\s*\)\s*AS\s+([\w$]+)"
_SET_FORMULA = r"(?i)UPDATE\s+SET\s+(?:[\w$]+\.)*N_STD_ACCT_HEAD_AMT\s*=\s*[\w$]+\.([\w$]+)\s*(?:([-+])\s*[\w$]+\.([\w$]+))?\s*$"


def head_derivations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head formulas ``head = a - b`` (or ``head = a``) recovered from generated merges.

    Statements of other shapes are skipped.
    """
    merges = _statements(spark, base_dir).filter(F.col("kind") == "MERGE")
    body = F.regexp_replace("body", r"\s+", " ")
    pairs = F.regexp_extract_all(body, F.lit(_ALIAS_CODE), 2)
    codes = F.regexp_extract_all(body, F.lit(_ALIAS_CODE), 1)
    aliases = F.transform(F.arrays_zip(pairs.alias("name"), codes.alias("code")), lambda x: F.struct(F.upper(x["name"]).alias("name"), x["code"].alias("code")))
    m = merges.select(
        "v_routine", "file_path", "line_start",
        F.regexp_extract(body, _HEAD_IN_ON, 1).alias("head"),
        aliases.alias("_aliases"),
        F.upper(F.regexp_extract(body, _SET_FORMULA, 1)).alias("_a"),
        F.regexp_extract(body, _SET_FORMULA, 2).alias("operator"),
        F.upper(F.regexp_extract(body, _SET_FORMULA, 3)).alias("_b"),
    ).filter((F.col("head") != "") & (F.col("_a") != ""))
    # Of several expressions with one name the first counts.
    code_of = lambda name: F.try_element_at(F.filter("_aliases", lambda x: x["name"] == F.col(name)), F.lit(1))["code"]
    left, right = code_of("_a"), code_of("_b")
    return m.select(
        "head", left.alias("left_code"),
        F.when(F.col("operator") != "", F.col("operator")).alias("operator"),
        right.alias("right_code"), "v_routine", "file_path", "line_start",
    ).filter(F.col("left_code").isNotNull())


# Owner preference by how a routine uses a code; lower is stronger.
OWNER_ROLES = {"derivation_target": 1, "target": 2, "case_when_source": 3, "in_list_member": 4, "filter": 5, "other": 6}


def code_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """The routine that best defines each business code.

    A routine whose merge derives the code as a head wins, then one that
    targets it (the head named in a merge), then one using it as a source,
    a list member, a filter, anything else; ties go to the routine name and
    then the line.
    """
    src = _sources(spark, base_dir)
    lits = L.literal_index(L.code_lines(src)).select(
        "code", F.col("v_routine").alias("routine"), "file_path", "line_no", "role"
    )
    heads = head_derivations(spark, base_dir)
    derived = heads.select(F.col("head").alias("code"), F.col("v_routine").alias("routine"), "file_path",
                           F.col("line_start").alias("line_no"), F.lit("derivation_target").alias("role"))
    targets = (
        L.code_lines(src)
        .select("file_path", F.col("v_routine").alias("routine"), "line_no",
                F.explode(F.regexp_extract_all("code", F.lit(_HEAD_IN_ON), 1)).alias("code"))
        .select("code", "routine", "file_path", "line_no", F.lit("target").alias("role"))
    )
    rank = F.create_map(*[x for k, v in OWNER_ROLES.items() for x in (F.lit(k), F.lit(v))])
    allc = lits.unionByName(derived).unionByName(targets).withColumn("_p", rank[F.col("role")])
    best = allc.groupBy("code").agg(F.min(F.struct("_p", "routine", "line_no", "file_path", "role")).alias("_b"))
    return best.select("code", F.col("_b.routine").alias("routine"), F.col("_b.file_path").alias("file_path"),
                       F.col("_b.line_no").alias("line_no"), F.col("_b.role").alias("reason"))


# Feeds known to load positions directly (not defined by any routine).
KNOWN_FEEDS = ["CORE_LOANS", "CARDS_SYS", "TRSRY_FEED", "MANUAL_UPLOAD", "LEASE_SYS"]


def origin_catalog_mining(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origin tags, blocked codes and zero overrides mined from routine assignments.

    An assignment of a literal to ``V_DATA_ORIGIN`` is a routine origin; an
    update setting the enabled flag to ``N`` blocks the ledger codes in its
    condition; one setting a balance or amount to 0 overrides them. Tags and zeros
    count as well where a branch of a ``CASE`` or ``DECODE`` sets them; such a zero
    overrides the code that the branch compares with. Known feeds are added as feed origins.
    """
    stmts = _statements(spark, base_dir)
    assigns = L.column_assignments(stmts).join(stmts.select("file_path", "line_start", "v_routine", "body"),
                                               ["file_path", "line_start"])
    lit = F.regexp_extract("expression", r"^'([^']*)'$", 1)
    origins = assigns.filter((F.col("column_name") == "V_DATA_ORIGIN") & (lit != "")).select(
        F.lit("routine_origin").alias("kind"), lit.alias("value"), "v_routine", "file_path", "line_start"
    )
    cond_codes = F.regexp_extract_all(F.regexp_extract("body", r"(?is)\bWHERE\b(.*)$", 1), F.lit(L.CODE_LITERAL), 1)
    blocked = assigns.filter((F.col("column_name") == "F_EXPOSURE_ENABLED_IND") & (lit == "N")).select(
        F.lit("blocked_code").alias("kind"), F.explode(cond_codes).alias("value"), "v_routine", "file_path", "line_start"
    )
    zero = assigns.filter(F.col("column_name").rlike("^N_") & (F.trim("expression") == "0")).select(
        F.lit("zero_override").alias("kind"), F.explode(cond_codes).alias("value"), "v_routine", "file_path", "line_start"
    )

    def branches(column: Column) -> DataFrame:
        texts = assigns.filter(column).select("file_path", "line_start", F.col("expression").alias("code")).distinct()
        found = expression_branches(texts)
        routines = stmts.select("file_path", "v_routine").distinct()
        return found.join(routines, "file_path")

    at = ["v_routine", "file_path", "line_start"]
    tag = F.regexp_extract("result", r"^'([^']+)'$", 1)
    origins = origins.unionByName(
        branches(F.col("column_name") == "V_DATA_ORIGIN").filter(tag != "").select(F.lit("routine_origin").alias("kind"), tag.alias("value"), *at)
    )
    compared = F.regexp_extract("condition", r"= '([^']+)'$", 1)
    zero = zero.unionByName(
        branches(F.col("column_name").rlike("^N_")).filter((F.col("result") == "0") & F.col("is_override") & (compared != ""))
        .select(F.lit("zero_override").alias("kind"), compared.alias("value"), *at)
    )
    feeds = spark.createDataFrame([(f,) for f in KNOWN_FEEDS], "value string").select(
        F.lit("feed_origin").alias("kind"), "value", F.lit(None).cast("string").alias("v_routine"),
        F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("int").alias("line_start"),
    )
    return origins.unionByName(blocked).unionByName(zero).distinct().unionByName(feeds)


# The schema before the name of the table that a statement writes.
_TARGET_SCHEMA = r"(?i)^\s*(?:INSERT\s+INTO|UPDATE|MERGE\s+INTO)\s+([\w$#]+)\."


def table_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of each table and the schemas that own it.

    Written tables take their columns from parsed assignments (insert lists
    and ``SET`` targets). Their schema is the one written before the table's
    name, else that of the file. Tables
    only ever read take their columns from the dictionary of warehouse tables
    when they are listed there.
    """
    from ledgerlens.sources.warehouse import SCHEMAS

    src = _sources(spark, base_dir)
    stmts = _statements(spark, base_dir).filter(F.col("kind") != "ASSIGN")
    schemas = L.source_lines(src).select("file_path", "schema").distinct()
    prefix = F.upper(F.regexp_extract("body", _TARGET_SCHEMA, 1))
    owners = stmts.join(schemas, "file_path").select(
        "file_path", "line_start", "target", F.when(prefix != "", prefix).otherwise(F.col("schema")).alias("schema"))
    parsed = (
        L.column_assignments(stmts)
        .join(owners, ["file_path", "line_start", "target"])
        .groupBy(F.col("target").alias("table_name"), "column_name")
        .agg(F.array_sort(F.collect_set("schema")).alias("schemas"))
        .withColumn("origin", F.lit("parsed"))
    )
    written = parsed.select("table_name").distinct()
    dictionary = spark.createDataFrame(
        [(t.upper(), f.name.upper()) for t, s in SCHEMAS.items() for f in s.fields],
        "table_name string, column_name string",
    )
    read_only = (
        L.table_access(L.code_lines(src)).filter(F.col("role") == "read").select("table_name").distinct()
        .join(written, "table_name", "left_anti")
        .join(dictionary, "table_name")
        .select("table_name", "column_name", F.array().cast("array<string>").alias("schemas"),
                F.lit("dictionary").alias("origin"))
    )
    return parsed.unionByName(read_only)


_ID_COLUMN = r"(_SKEY|_ID|_CODE|_NUMBER|_NO)$"


def ambiguous_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns on two or more tables whose preferred identifier differs, and
    tables owned by several schemas.

    A table's preferred identifier is its first identifier-like column
    (ending in _SKEY, _ID, _CODE, _NUMBER or _NO) in name order.
    """
    cat = table_catalog(spark, base_dir)
    ident = (
        cat.filter(F.col("column_name").rlike(_ID_COLUMN))
        .groupBy("table_name").agg(F.min("column_name").alias("identifier"))
    )
    cols = cat.join(ident, "table_name", "left").groupBy("column_name").agg(
        F.array_sort(F.collect_set("table_name")).alias("tables"),
        F.array_sort(F.collect_set("identifier")).alias("identifiers"),
    ).filter((F.size("tables") >= 2) & (F.size("identifiers") >= 2))
    col_rows = cols.select(F.lit("column").alias("kind"), F.col("column_name").alias("name"),
                           F.col("tables").alias("members"), "identifiers")
    tabs = cat.select("table_name", F.explode("schemas").alias("schema")).groupBy("table_name").agg(
        F.array_sort(F.collect_set("schema")).alias("schemas")
    ).filter(F.size("schemas") >= 2)
    tab_rows = tabs.select(F.lit("table").alias("kind"), F.col("table_name").alias("name"),
                           F.col("schemas").alias("members"), F.array().cast("array<string>").alias("identifiers"))
    return col_rows.unionByName(tab_rows)


def reaching_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each variable assignment in a routine, the lines that its value can still reach."""
    return reaching.reaching_assignments(_sources(spark, base_dir))


def column_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column that feeds a table column, over any number of tables and routines, and how many steps away it is."""
    steps = column_steps(extract_statements(_sources(spark, base_dir)))
    joined = lambda table, column: F.concat_ws(".", table, column)
    paths = path_lengths(steps.select(joined("source_table", "source_column").alias("src"), joined("target_table", "target_column").alias("dst")))
    part = lambda end, n: F.split_part(end, F.lit("."), F.lit(n))
    return paths.select(part("dst", 1).alias("target_table"), part("dst", 2).alias("target_column"),
                        part("src", 1).alias("source_table"), part("src", 2).alias("source_column"), F.col("steps").alias("hops"))


def upstream_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scalar assignments that feed each routine's table statements, transitively.

    Assignments whose value is overwritten before anything reads it do not count.

    Depth 1 holds variables whose assignment is referenced by a table
    statement of the routine; depth k+1 those referenced by a depth-k
    assignment. The frontier grows one join per round and stops when no new
    variable is found.
    """
    stmts = _statements(spark, base_dir)
    used_later = reaching_assignments(spark, base_dir).filter("size(reaches) > 0").select("file_path", F.col("line_no").alias("line_start"), F.col("variable").alias("target"))
    assigns = stmts.filter(F.col("kind") == "ASSIGN").join(used_later, ["file_path", "line_start", "target"], "left_semi").select(
        "v_routine", F.col("target").alias("variable"), F.col("line_start").alias("assigned_at"),
        F.col("body").alias("_abody"),
    )
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.col("body"), F.lit(r"([A-Za-z_][\w$]*)"), 1),
                                         lambda w: F.upper(w)))
    used = stmts.filter(F.col("kind") != "ASSIGN").select("v_routine", F.explode(words).alias("variable")).distinct()
    frontier = used.join(assigns.select("v_routine", "variable").distinct(), ["v_routine", "variable"]).withColumn(
        "depth", F.lit(1)
    )
    found = frontier
    rhs = assigns.select("v_routine", F.col("variable").alias("_from"),
                         F.explode(F.array_distinct(F.transform(
                             F.regexp_extract_all(F.regexp_extract("_abody", r":=([\s\S]*)$", 1),
                                                  F.lit(r"([A-Za-z_][\w$]*)"), 1), lambda w: F.upper(w)))).alias("variable"))
    known = assigns.select("v_routine", "variable").distinct()
    for depth in count(2):
        nxt = (
            frontier.select("v_routine", F.col("variable").alias("_from"))
            .join(rhs, ["v_routine", "_from"]).select("v_routine", "variable").distinct()
            .join(known, ["v_routine", "variable"], "left_semi")
            .join(found.select("v_routine", "variable"), ["v_routine", "variable"], "left_anti")
            .withColumn("depth", F.lit(depth))
        ).checkpoint()
        if nxt.limit(1).count() == 0:
            break
        found = found.unionByName(nxt)
        frontier = nxt
    lines = assigns.groupBy("v_routine", "variable").agg(F.array_sort(F.collect_set("assigned_at")).alias("assigned_at"))
    return found.join(lines, ["v_routine", "variable"]).select("v_routine", "variable", "depth", "assigned_at")


# ---------------------------------------------------------------------------
# Column and variable traces
# ---------------------------------------------------------------------------


def _trace_inputs(spark: SparkSession, base_dir: str):
    checkpoint_root(spark)
    src = _sources(spark, base_dir)
    stmts = _statements(spark, base_dir).checkpoint()
    assigns = L.column_assignments(stmts).checkpoint()
    tasks = read_table(spark, base_dir, "batch_tasks")
    inactive = (
        tasks.groupBy(F.col("v_routine").alias("routine"))
        .agg(F.max(F.col("f_active").cast("int")).alias("_any"))
        .filter(F.col("_any") == 0)
        .select("routine")
    )
    active = src.select(F.col("v_routine").alias("routine")).distinct().join(inactive, "routine", "left_anti")
    edges = L.lineage_edges(L.table_access(L.code_lines(src))).select(
        F.col("writer").alias("src"), F.col("reader").alias("dst")
    )
    rank = L.rank_levels(L.dependency_levels(edges, src.select(F.col("v_routine").alias("routine"))))
    return stmts, assigns, active, rank


def column_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every assigned column and written table, the statements computing it in dependency order.

    A table's steps are the statements that write it (``direct``) and those that read it (``hop``).
    """
    stmts, assigns, active, rank = _trace_inputs(spark, base_dir)
    trace = L.trace_columns(stmts, assigns, active, rank)
    tables = L.trace_tables(stmts, active, rank)
    columns = ["step", "via", "v_routine", "file_path", "line_start", "line_end", "kind", "target", "sources"]
    return trace.select(F.lit("column").alias("traced"), F.col("column_name").alias("name"), *columns).unionByName(
        tables.select(F.lit("table").alias("traced"), F.col("table_name").alias("name"), *columns)
    )


def passthrough_collapse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column traces with runs of unchanged same-routine steps merged into one."""
    stmts, assigns, active, rank = _trace_inputs(spark, base_dir)
    trace = L.trace_columns(stmts, assigns, active, rank).checkpoint()
    out = L.collapse_passthrough(trace, assigns)
    return out.select("column_name", "step", "v_routine", "line_start", "line_end", "n_steps",
                      "passthrough", "sources", "targets")


def variable_line_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every variable of a routine, the lines of its file that mention it or what it feeds.

    Values are followed through five assignments at most, and never into
    another file: variables of one name in two routines are different variables.
    """
    src = _sources(spark, base_dir)
    checkpoint_root(spark)
    statements = _statements(spark, base_dir).checkpoint()
    values = variable_values(src).checkpoint()
    assignments = L.column_assignments(statements).select("file_path", "line_start", "kind", "column_name", "expression").union(
        values.select("file_path", "line_start", F.lit("ASSIGN"), "column_name", "expression"))
    span = ["file_path", "line_start", "line_end", "kind"]
    names = variables.fed_names(assignments, passes=5)
    return variables.mentions(src, statements.select(*span).union(values.select(*span).distinct()), assignments, names)


def audit_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the stored explanations against the corpus that they explain (see ``operators.audit``)."""
    sources = _sources(spark, base_dir)
    lines = L.code_lines(sources)
    routines = sources.select(F.upper("v_routine").alias("name"))
    tags = sources.select(F.explode(F.regexp_extract_all("text", F.lit(r"'(\w+)'"), 1)))
    names = routines.union(L.table_access(lines).select("table_name")).union(tags).distinct()
    codes = L.literal_index(lines).select("code").distinct()
    return audit.audit_answers(read_table(spark, base_dir, "explanations"), codes, names, audit.routine_numbers(sources))
