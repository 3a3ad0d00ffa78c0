"""Lineage over a table of stored-routine source files.

The corpus is a DataFrame with one row per source file. Everything here is a
Spark job over that table: files are split into numbered lines, comments are
blanked with a token regex (JVM side), and table writes and reads, quoted
business codes and routine calls are found per line with regular expressions.
Statements and what they assign come from :mod:`ledgerlens.operators.statements`.
Cross-file work (edges, levels, call paths, coverage) is joins and
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.relational import forward_fill, ranged_row_number
from ledgerlens.operators.statements import NAME, assigned_columns, blank_comments
from ledgerlens.session import checkpoint_root

# The SET of a merge's UPDATE SET is a keyword, not a table.
WRITE_FORMS = r"(?i)\b(?:INSERT\s+INTO|UPDATE(?!\s+SET\b)|MERGE\s+INTO|DELETE\s+FROM)\s+" + NAME
READ_FORMS = r"(?i)\b(?:FROM|USING|JOIN)\s+" + NAME
# Quoted business codes: ledger codes (9 digits) and capital heads.
CODE_LITERAL = r"'(\d{9}|CAPH?\d{3,4})'"
# A call: SCHEMA.NAME( outside comments.
CALL_FORM = r"\b[A-Za-z_][A-Za-z0-9_$#]*\.([A-Za-z_][A-Za-z0-9_$#]*)\("
# Words that can stand before '(' after a dot but are not routines.
SQL_KEYWORDS = [
    "SELECT", "FROM", "WHERE", "AND", "OR", "NOT", "IN", "EXISTS", "VALUES", "INTO", "SET",
    "INSERT", "UPDATE", "DELETE", "MERGE", "USING", "ON", "JOIN", "CASE", "WHEN", "THEN",
    "ELSE", "END", "SUM", "MAX", "MIN", "AVG", "COUNT", "NVL", "COALESCE", "DECODE",
    "TO_DATE", "TO_CHAR", "TO_NUMBER", "EXTRACT", "TRUNC", "ROUND", "SUBSTR", "TRIM",
    "UPPER", "LOWER", "GREATEST", "LEAST", "ABS", "CAST", "OVER", "PARTITION",
]

def blank_quotes(line: Column) -> Column:
    """A line with the content of quoted literals blanked (quotes kept)."""
    return F.regexp_replace(line, r"'(?:[^']|'')*'", "''")


def _lines(text: Column) -> Column:
    """Pieces of ``text`` split on newlines, without the empty piece after a final newline."""
    parts = F.split(text, "\n", -1)
    return F.when(
        text.endswith("\n"), F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    ).otherwise(parts)


def routine_from_path(path: Column) -> Column:
    """File name without folders and without a ``.sql`` extension."""
    return F.regexp_replace(F.regexp_extract(path, r"([^/\\]*)$", 1), r"(?i)\.sql$", "")


def declared_schema(text: Column, fallback: Column, within: int = 40) -> Column:
    """Name after ``-- schema:`` on the first such line among the first ``within``
    lines, trimmed and upper-cased; ``fallback`` when there is none or it is empty."""
    head = F.slice(_lines(text), 1, within)
    names = F.transform(
        F.filter(head, lambda ln: ln.contains("-- schema:")),
        lambda ln: F.upper(F.trim(F.regexp_extract(ln, r"-- schema:(.*)$", 1))),
    )
    first = F.try_element_at(names, F.lit(1))
    return F.coalesce(F.when(first != F.lit(""), first), fallback)


def source_lines(sources: DataFrame) -> DataFrame:
    """One row per file line: ``file_path, routine, schema, line_no, line``."""
    return sources.select(
        "file_path",
        routine_from_path(F.col("file_path")).alias("routine"),
        declared_schema(F.col("text"), F.col("v_schema")).alias("schema"),
        F.posexplode(_lines(F.col("text"))).alias("_pos", "line"),
    ).select("file_path", "routine", "schema", (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def code_lines(sources: DataFrame) -> DataFrame:
    """Comment-blanked lines: ``file_path, v_routine, line_no, code``."""
    return sources.select(
        "file_path",
        "v_routine",
        F.posexplode(_lines(blank_comments(F.col("text")))).alias("_pos", "code"),
    ).select("file_path", "v_routine", (F.col("_pos") + 1).cast("int").alias("line_no"), "code")


def table_access(lines: DataFrame) -> DataFrame:
    """Tables written and read per line: ``table_name, file_path, v_routine, line_no, role``.

    A line writes T through ``INSERT INTO``, ``UPDATE``, ``MERGE INTO`` or
    ``DELETE FROM``; it reads T through ``FROM``, ``USING`` or ``JOIN`` other than
    those write forms. Names are upper-cased with any schema prefix dropped.
    """
    code = blank_quotes(F.col("code"))
    writes = F.regexp_extract_all(code, F.lit(WRITE_FORMS), 1)
    reads = F.regexp_extract_all(F.regexp_replace(code, WRITE_FORMS, " "), F.lit(READ_FORMS), 1)
    roles = F.concat(
        F.transform(writes, lambda t: F.struct(F.upper(t).alias("table_name"), F.lit("write").alias("role"))),
        F.transform(reads, lambda t: F.struct(F.upper(t).alias("table_name"), F.lit("read").alias("role"))),
    )
    return (
        lines.select("file_path", "v_routine", "line_no", F.explode(roles).alias("_a"))
        .select("_a.table_name", "file_path", "v_routine", "line_no", "_a.role")
        .distinct()
    )


def lineage_edges(access: DataFrame) -> DataFrame:
    """One edge per (writer routine, reader routine, table) over shared tables.

    Each side is first reduced to distinct (routine, table) pairs, so a
    table's edge count is writers x readers, never lines x lines.
    """
    w = access.filter(F.col("role") == "write").select(
        F.col("v_routine").alias("writer"), "table_name"
    ).distinct()
    r = access.filter(F.col("role") == "read").select(
        F.col("v_routine").alias("reader"), "table_name"
    ).distinct()
    return w.join(r, "table_name").select("writer", "reader", "table_name")


def dependency_levels(edges: DataFrame, routines: DataFrame, checkpoint_every: int = 8) -> DataFrame:
    """Depth of each routine in a directed graph, by repeated peeling.

    ``edges`` has ``src, dst``; ``routines`` has ``routine``. Level 0 holds
    routines with no incoming edge; a routine gets level k+1 once all its
    predecessors have levels, the largest being k. Routines never reached
    this way (in a cycle or below one) get a NULL level and ``in_cycle``.

    Each round peels the routines whose remaining predecessors are all
    levelled: one anti join against the remaining edges' targets. Each new
    level is checkpointed, so later rounds refer to it as a stored leaf and
    the plan grows by one join per round instead of doubling; the remaining
    routines and edges are checkpointed every ``checkpoint_every`` rounds.
    Adaptive execution chooses how each anti join runs by the measured sizes.
    """
    checkpoint_root(edges.sparkSession)
    remaining_edges = edges.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint()
    nodes = routines.select("routine").distinct().checkpoint()
    remaining = nodes
    levels: list[DataFrame] = []
    level = 0
    while True:
        blocked = remaining_edges.select(F.col("dst").alias("routine")).distinct()
        # Cached, then checkpointed lazily: the count that tests for an empty
        # level also writes the checkpoint from the cached rows.
        cached = remaining.join(blocked, "routine", "left_anti").withColumn("level", F.lit(level).cast("int")).cache()
        ready = cached.checkpoint(eager=False)
        found = ready.count()
        cached.unpersist()
        if found == 0:
            break
        levels.append(ready)
        remaining = remaining.join(ready.select("routine"), "routine", "left_anti")
        remaining_edges = remaining_edges.join(ready.select(F.col("routine").alias("src")), "src", "left_anti")
        level += 1
        if level % checkpoint_every == 0:
            remaining, remaining_edges = remaining.checkpoint(), remaining_edges.checkpoint()
    levelled = nodes.limit(0).withColumn("level", F.lit(None).cast("int"))
    for lv in levels:
        levelled = levelled.unionByName(lv)
    out = nodes.join(levelled, "routine", "left")
    return out.withColumn("in_cycle", F.col("level").isNull())


def rank_levels(levels: DataFrame) -> DataFrame:
    """Report order: ascending level with NULLs last, ties by routine name.

    Numbered by range partitions rather than one global window.
    """
    ranked = ranged_row_number(levels, [], [F.col("level").asc_nulls_last(), F.col("routine")], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def literal_index(lines: DataFrame) -> DataFrame:
    """Quoted business codes per line with their role in the statement.

    Role, by priority: ``in_list_member`` inside an ``IN ( ... )`` list,
    ``case_when_source`` right after ``WHEN ... =``, ``filter`` when ``WHERE``,
    ``AND`` or ``ON`` stands earlier on the line, else ``other``.
    """
    code = F.col("code")
    codes = F.regexp_extract_all(code, F.lit(CODE_LITERAL), 1)
    pieces = F.split(code, CODE_LITERAL, -1)

    def role(i: Column) -> Column:
        prefix = F.array_join(F.slice(F.col("_pieces"), 1, i), "#")
        return (
            F.when(prefix.rlike(r"(?i)\bIN\s*\([^)]*$"), F.lit("in_list_member"))
            .when(prefix.rlike(r"(?i)\bWHEN\b.*=\s*$"), F.lit("case_when_source"))
            .when(prefix.rlike(r"(?i)\b(WHERE|AND|ON)\b"), F.lit("filter"))
            .otherwise(F.lit("other"))
        )

    found = lines.select("file_path", "v_routine", "line_no", codes.alias("_codes"), pieces.alias("_pieces"))
    found = found.filter(F.size("_codes") > 0)
    occ = F.transform(
        F.sequence(F.lit(1), F.size("_codes")),
        lambda i: F.struct(F.element_at("_codes", i).alias("code"), role(i).alias("role")),
    )
    return (
        found.select("file_path", "v_routine", "line_no", F.explode(occ).alias("_o"))
        .select("_o.code", "file_path", "v_routine", "line_no", "_o.role")
        .distinct()
    )


def call_edges(lines: DataFrame) -> DataFrame:
    """Direct calls ``SCHEMA.NAME(`` per routine: ``caller, callee`` (upper-cased).

    A routine's own name, as in its ``CREATE`` header, is no call, also where a
    second file holds the routine.
    """
    callees = F.regexp_extract_all(blank_quotes(F.col("code")), F.lit(CALL_FORM), 1)
    own = F.upper(routine_from_path(F.col("file_path")))
    return (
        lines.select(F.upper("v_routine").alias("caller"), own.alias("_own"), F.explode(callees).alias("_c"))
        .select("caller", "_own", F.upper("_c").alias("callee"))
        .filter(~F.col("callee").isin(SQL_KEYWORDS) & (F.col("callee") != F.col("_own")) & (F.col("callee") != F.col("caller")))
        .select("caller", "callee")
        .distinct()
    )


def call_paths(calls: DataFrame, known: DataFrame, max_depth: int = 3) -> DataFrame:
    """Routines reachable from each routine in 1 to ``max_depth`` calls.

    One row per (caller, callee) with the shortest depth and a status:
    ``circular`` when the callee is the caller itself (at the shortest depth
    any other callee already on the path would have been reached earlier),
    ``resolved`` when it is a known routine, else ``not_found``. Only resolved
    callees are expanded. The search is breadth-first: each round joins the
    new frontier with the direct calls and drops pairs already reached, so
    every (caller, callee) pair is produced once.
    """
    k = known.select(F.upper("routine").alias("callee")).distinct().withColumn("_known", F.lit(True))
    step = calls.select("caller", "callee").distinct()

    def classify(df: DataFrame, depth: int) -> DataFrame:
        return (
            df.join(k, "callee", "left")
            .withColumn(
                "status",
                F.when(F.col("callee") == F.col("origin"), F.lit("circular"))
                .when(F.col("_known").isNotNull(), F.lit("resolved"))
                .otherwise(F.lit("not_found")),
            )
            .withColumn("depth", F.lit(depth).cast("int"))
            .drop("_known")
        )

    frontier = classify(step.select(F.col("caller").alias("origin"), "callee"), 1)
    found = frontier
    for depth in range(2, max_depth + 1):
        expand = frontier.filter(F.col("status") == "resolved").select(
            "origin", F.col("callee").alias("_via")
        )
        nxt = (
            expand.join(step.withColumnRenamed("caller", "_via"), "_via")
            .select("origin", "callee")
            .distinct()
            .join(found.select("origin", "callee"), ["origin", "callee"], "left_anti")
        )
        frontier = classify(nxt, depth)
        found = found.unionByName(frontier)
    return found.select(F.col("origin").alias("caller"), "callee", "depth", "status")


# ---------------------------------------------------------------------------
# Column assignments
# ---------------------------------------------------------------------------


def column_assignments(statements: DataFrame) -> DataFrame:
    """Target column and expression of every assignment in the statements.

    ``SET`` pairs of updates and merges, insert column lists paired with each
    select list or with the values, and scalar assignments. Each expression is
    classed, first match wins: ``FALLBACK`` (NVL, NVL2, COALESCE), ``CONDITIONAL``
    (CASE, DECODE), ``ARITHMETIC`` (an operator outside quotes), ``VARIABLE_REFERENCE``
    (a bare name without a table alias), else ``DIRECT``.
    """
    pairs = assigned_columns(statements).filter(F.col("expression").isNotNull())
    expr = blank_quotes(F.col("expression"))
    cls = (
        F.when(expr.rlike(r"(?i)\b(NVL2?|COALESCE)\s*\("), F.lit("FALLBACK"))
        .when(expr.rlike(r"(?i)\bCASE\b|\bDECODE\s*\("), F.lit("CONDITIONAL"))
        .when(expr.rlike(r"[+*/]|[\w)]\s*-\s*[\w(]"), F.lit("ARITHMETIC"))
        .when(expr.rlike(r"^[A-Za-z_][\w$]*$"), F.lit("VARIABLE_REFERENCE"))
        .otherwise(F.lit("DIRECT"))
    )
    # Statements unfold to far more than their files hold, so they are dealt out and never sent to every worker.
    joined = pairs.join(statements.select("file_path", "line_start", "kind", "target").hint("merge"), ["file_path", "line_start"])
    return joined.withColumn("assignment_class", cls)


# ---------------------------------------------------------------------------
# Column traces
# ---------------------------------------------------------------------------

_WORDS = r"([A-Za-z_][A-Za-z0-9_$]*)"


def upper_words(text: Column) -> Column:
    """Distinct upper-cased identifier-like words of ``text``."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_WORDS), 1), lambda w: F.upper(w)))


def column_aliases(assignments: DataFrame) -> DataFrame:
    """Pairs of columns copied one into the other by a direct assignment.

    ``assignments`` has ``column_name``, ``expression`` and
    ``assignment_class``; a ``DIRECT`` expression ``[alias.]OTHER`` makes
    ``OTHER`` an alias of the column and the column an alias of ``OTHER``.
    Returns ``term, alias`` including each column as its own alias.
    """
    copied = F.upper(F.regexp_extract("expression", r"^(?:[A-Za-z_][\w$]*\.)?([A-Za-z_][\w$]*)$", 1))
    pairs = assignments.filter(F.col("assignment_class") == "DIRECT").select(
        F.col("column_name").alias("term"), copied.alias("alias")
    ).filter((F.col("alias") != "") & (F.col("alias") != F.col("term")))
    both = pairs.unionByName(pairs.select(F.col("alias").alias("term"), F.col("term").alias("alias")))
    selves = assignments.select(F.col("column_name").alias("term"), F.col("column_name").alias("alias"))
    return both.unionByName(selves).distinct()


def trace_columns(
    statements: DataFrame,
    assignments: DataFrame,
    active_routines: DataFrame,
    routine_rank: DataFrame,
) -> DataFrame:
    """Statements that compute each column, through aliases and one lineage hop.

    ``statements`` carries ``v_routine, file_path, line_start, line_end, kind,
    target, sources, body``; ``assignments`` the column assignments of those
    statements; ``active_routines`` the routines with an active task (or no
    task); ``routine_rank`` a ``routine, rank`` dependency order.

    For every assigned column C: the statements assigning C or an alias of C
    (``via = direct``/``alias``), plus one hop: statements that read a table a
    direct statement writes and mention C (``via = hop``). Statements of
    routines whose tasks are all inactive are dropped. Steps are ordered by
    the routine's dependency rank, then line, then file.
    """
    key = ["file_path", "line_start"]
    aliases = column_aliases(assignments)
    assigned = assignments.select(*key, F.col("column_name").alias("alias")).distinct()
    direct = (
        aliases.join(assigned, "alias")
        .select(F.col("term").alias("column_name"), *key,
                F.when(F.col("term") == F.col("alias"), F.lit("direct")).otherwise(F.lit("alias")).alias("via"))
        .groupBy("column_name", *key).agg(F.max("via").alias("via"))
    )
    meta = statements.select(*key, "v_routine", "line_end", "kind", "target", "sources", "body")
    direct_targets = direct.join(meta.select(*key, F.col("target").alias("_written")), key).select(
        "column_name", "_written"
    ).distinct()
    words = meta.select(*key, "sources", F.explode(upper_words(F.col("body"))).alias("column_name"))
    readers = words.select(*key, "column_name", F.explode("sources").alias("_written"))
    hop = (
        direct_targets.join(readers, ["_written", "column_name"])
        .select("column_name", *key, F.lit("hop").alias("via"))
        .join(direct.select("column_name", *key), ["column_name", *key], "left_anti")
        .distinct()
    )
    steps = direct.unionByName(hop).join(meta.drop("body"), key)
    return _in_dependency_order(steps, "column_name", active_routines, routine_rank)


def trace_tables(statements: DataFrame, active_routines: DataFrame, routine_rank: DataFrame) -> DataFrame:
    """Statements that write each table (``via = direct``) or only read it (``via = hop``), in order."""
    changes = statements.filter("kind <> 'ASSIGN'")
    writes = changes.filter("target IS NOT NULL").withColumn("table_name", F.col("target")).withColumn("via", F.lit("direct"))
    reads = changes.withColumn("table_name", F.explode("sources")).withColumn("via", F.lit("hop"))
    reads = reads.filter(~F.col("target").eqNullSafe(F.col("table_name")))
    written = writes.select("table_name").distinct()
    steps = writes.unionByName(reads.join(written, "table_name", "left_semi"))
    return _in_dependency_order(steps, "table_name", active_routines, routine_rank)


def _in_dependency_order(steps: DataFrame, name: str, active_routines: DataFrame, routine_rank: DataFrame) -> DataFrame:
    """Steps of active routines, numbered per ``name`` by the routine's rank, then line, then file."""
    steps = steps.join(active_routines.select(F.col("routine").alias("v_routine")), "v_routine", "left_semi")
    ranked = steps.join(routine_rank.select(F.col("routine").alias("v_routine"), F.col("rank").alias("_rank")),
                        "v_routine", "left")
    # A column such as the reporting date is assigned almost everywhere, so
    # steps are numbered by range partitions, not one window per column.
    order = [F.col("_rank").asc_nulls_last(), F.col("line_start"), F.col("file_path")]
    return ranged_row_number(ranked, [name], order, "step").withColumn("step", F.col("step").cast("int")).drop("_rank")


def collapse_passthrough(trace: DataFrame, assignments: DataFrame) -> DataFrame:
    """Merge consecutive same-routine steps that leave the traced column unchanged.

    A step passes the column through when its statement does not assign the
    column, or assigns it from itself (``[alias.]C``). Runs of such steps
    within one routine become one step spanning their lines, with their
    sources and targets combined and a step count.
    """
    key = ["file_path", "line_start"]
    own = assignments.select(*key, "column_name", F.upper("expression").alias("_expr"))
    t = trace.join(own, [*key, "column_name"], "left")
    copy_of_self = F.regexp_replace("_expr", r"^[A-Za-z_][\w$]*\.", "") == F.col("column_name")
    t = t.withColumn("_pass", F.col("_expr").isNull() | copy_of_self)
    per_step = t.groupBy("column_name", "step", *key, "v_routine", "line_end", "kind", "target", "sources").agg(
        F.min(F.col("_pass").cast("int")).cast("boolean").alias("passthrough")
    )
    # Steps are dense per column, so the previous step is an equi-join on
    # step - 1, and the island of a step is its latest island start carried
    # forward in blocks of steps: no window ever holds a whole column.
    prev = per_step.select(
        "column_name", (F.col("step") + 1).alias("step"),
        F.col("passthrough").alias("_prev_pass"), F.col("v_routine").alias("_prev_routine"),
    )
    flagged = per_step.join(prev, ["column_name", "step"], "left")
    joins_previous = (
        F.col("passthrough") & F.coalesce(F.col("_prev_pass"), F.lit(False))
        & (F.col("_prev_routine") == F.col("v_routine"))
    )
    flagged = flagged.withColumn("_start", F.when(joins_previous, F.lit(None)).otherwise(F.col("step")))
    islands = forward_fill(
        flagged, ["column_name"], [F.col("step")], "_start", "_island", ts_col=None,
        bucket=F.floor(F.col("step") / F.lit(4096)),
    )
    return islands.groupBy("column_name", "_island").agg(
        F.min("step").alias("step"),
        F.first("v_routine").alias("v_routine"),
        F.min("line_start").alias("line_start"),
        F.max("line_end").alias("line_end"),
        F.count(F.lit(1)).alias("n_steps"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"),
        F.array_sort(F.collect_set("target")).alias("targets"),
        F.min(F.col("passthrough").cast("int")).cast("boolean").alias("passthrough"),
    ).drop("_island")
