"""Variables of stored routines: what their values feed, and the lines that mention them.

Everything starts from parsed statements and their assignments, so a name counts by its
role in a statement, not by the wording of a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.lineage import code_lines, source_lines, upper_words


def fed_names(assignments: DataFrame, passes: int) -> DataFrame:
    """Names in the same file that a variable's value reaches: file_path, variable, name.

    ``assignments`` has file_path, kind, column_name and expression. A variable reaches
    itself, then whatever is assigned from an expression that uses a name reached before.
    """
    flows = assignments.select(
        "file_path", F.explode(upper_words(F.col("expression"))).alias("name"), F.upper("column_name").alias("fed")
    ).distinct().checkpoint()
    own = assignments.filter("kind = 'ASSIGN'").select("file_path", F.upper("column_name").alias("variable")).distinct()
    reached = own.withColumn("name", F.col("variable"))
    for _ in range(passes):
        further = reached.join(flows.hint("merge"), ["file_path", "name"]).select("file_path", "variable", F.col("fed").alias("name"))
        reached = reached.union(further).distinct().checkpoint()
    return reached


def mentions(sources: DataFrame, statements: DataFrame, assignments: DataFrame, names: DataFrame) -> DataFrame:
    """Lines that mention a reached name, with the statement they belong to.

    ``operation`` is the kind of that statement, ``CONTROL`` for lines outside of
    statements (declarations, conditions, loops) and ``COMMENT`` where the names stand in
    comments only. ``sets`` tells whether the statement gives one of the names its value.
    """
    at, start = ["file_path", "line_no"], ["file_path", "line_start"]
    # Texts unfold to far more than their files hold, so each join deals out both sides and sends neither to every worker.
    code = code_lines(sources).select(*at, "v_routine", upper_words(F.col("code")).alias("live")).distinct()
    lines = source_lines(sources).select(*at, "line").distinct()
    words = lines.select(*at, F.explode(upper_words(F.col("line"))).alias("name"))
    found = words.join(names.hint("merge"), ["file_path", "name"]).groupBy("variable", *at).agg(F.array_sort(F.collect_set("name")).alias("aliases"))
    found = found.join(lines.hint("merge"), at).join(code.hint("merge"), at).withColumn("in_code", F.arrays_overlap("live", "aliases"))
    given = assignments.groupBy(*start).agg(F.collect_set(F.upper("column_name")).alias("given"))
    spans = statements.select("file_path", F.explode(F.sequence("line_start", "line_end")).alias("line_no"), F.struct("line_start", "kind").alias("statement"))
    # A line where one statement ends and another starts belongs to the later one.
    spans = spans.groupBy(*at).agg(F.max("statement").alias("statement")).select(*at, "statement.*")
    return found.join(spans.hint("merge"), at, "left").join(given.hint("merge"), start, "left").select(
        F.col("variable").alias("seed"), "v_routine", *at,
        F.when(~F.col("in_code"), "COMMENT").otherwise(F.coalesce("kind", F.lit("CONTROL"))).alias("operation"),
        (F.col("in_code") & F.coalesce(F.arrays_overlap("given", "aliases"), F.lit(False))).alias("sets"),
        "aliases", F.trim("line").alias("text"))
