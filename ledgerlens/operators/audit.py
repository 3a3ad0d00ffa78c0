"""Audit of stored explanations against the source corpus.

An explanation cites codes, routines, numbers and lines. Each is checked against what the
corpus holds, and the wording is searched for guesses and for claims that the source was
missing. The confidence follows from the checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Business codes: ledger codes and capital heads.
CODE = r"\b(\d{9}|CAPH?\d{3,4})\b"
# Routine-like names: upper-case words joined by at least two underscores.
ROUTINE = r"\b([A-Z][A-Z0-9]*(?:_[A-Z0-9]+){2,})\b"
NUMBER = r"(?<![\w.])(\d+(?:\.\d+)?)(?![\w]|\.\d)"
LINES = r"(?i)\b(?:lines?\s+|L)\d+(?:\s*-\s*\d+)?\b"
# Explanations of logic need evidence from a source.
LOGIC_TYPES = ["COLUMN_LOGIC", "FUNCTION_LOGIC", "VARIABLE_TRACE"]


def _found(text: Column, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))


def _says_any(text: Column, phrases: Column) -> Column:
    """Whether ``text`` holds one of ``phrases`` as whole words, in any case."""

    def words(value: Column) -> Column:
        return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(value), r"[^a-z0-9]+", " ")), F.lit(" "))

    return F.coalesce(F.exists(phrases, lambda phrase: words(text).contains(words(phrase))), F.lit(False))


def routine_numbers(sources: DataFrame) -> DataFrame:
    """Distinct ``routine, number`` pairs written in the source files."""
    return sources.select(F.upper("v_routine").alias("routine"), F.explode(_found(F.col("text"), NUMBER)).alias("number")).distinct()


def audit_answers(answers: DataFrame, codes: DataFrame, names: DataFrame, numbers: DataFrame) -> DataFrame:
    """Check each explanation and assign a confidence.

    ``answers`` is the table of explanations; ``codes`` has ``code``, the quoted codes of the
    corpus; ``names`` has ``name``, its routines, tables and quoted tags; ``numbers`` is as
    :func:`routine_numbers` gives it. A number is invented unless a routine that was read for
    the explanation holds it. Saying that the source is missing contradicts having read one.

    Confidence is 0.95, or 0.4 with warnings; 0.8 and 0.2 without a cited line; and 0 for
    an explanation of logic that names neither a known routine nor a known code.
    """
    text = F.coalesce("v_answer", F.lit(""))
    prose = F.regexp_replace(F.regexp_replace(text, LINES, " "), CODE, " ")
    read = F.array_distinct(F.transform(F.coalesce("routines", F.array().cast("array<string>")), lambda r: F.upper(r)))
    a = answers.select(
        "n_answer_id", "v_query_type", read.alias("read"), _found(text, CODE).alias("codes"), _found(prose, NUMBER).alias("numbers"),
        F.array_distinct(F.concat(_found(prose, ROUTINE), read)).alias("names"),
        _says_any(text, F.col("hedges")).alias("hedging"),
        (_says_any(text, F.col("denials")) & (F.size(read) > 0)).alias("contradiction"), text.rlike(LINES).alias("cites_line"),
    )

    def sorted_per_answer(rows: DataFrame, column: str, alias: str) -> DataFrame:
        return rows.groupBy("n_answer_id").agg(F.array_sort(F.collect_set(column)).alias(alias))

    cited_codes = a.select("n_answer_id", F.explode("codes").alias("code"))
    cited_names = a.select("n_answer_id", F.explode("names").alias("name"))
    cited_numbers = a.select("n_answer_id", F.explode("numbers").alias("number"))
    known_numbers = a.select("n_answer_id", F.explode("read").alias("routine"), "numbers").join(numbers, "routine").filter(
        F.array_contains("numbers", F.col("number"))
    )
    evidence = cited_codes.join(codes, "code", "left_semi").select("n_answer_id").union(
        cited_names.join(names, "name", "left_semi").select("n_answer_id")
    ).distinct().withColumn("evidence", F.lit(True))
    checks = {
        "ungrounded_codes": sorted_per_answer(cited_codes.join(codes, "code", "left_anti"), "code", "ungrounded_codes"),
        "unknown_routines": sorted_per_answer(cited_names.join(names, "name", "left_anti"), "name", "unknown_routines"),
        "invented_numbers": sorted_per_answer(cited_numbers.join(known_numbers, ["n_answer_id", "number"], "left_anti"), "number", "invented_numbers"),
    }
    out = a.join(evidence, "n_answer_id", "left")
    for column, found in checks.items():
        out = out.join(found, "n_answer_id", "left").withColumn(column, F.coalesce(column, F.array().cast("array<string>")))
    warned = F.col("hedging") | F.col("contradiction")
    for column in checks:
        warned = warned | (F.size(column) > 0)
    confidence = (
        F.when(F.col("v_query_type").isin(LOGIC_TYPES) & F.col("evidence").isNull(), 0.0)
        .when(F.col("cites_line"), F.when(warned, 0.4).otherwise(0.95))
        .otherwise(F.when(warned, 0.2).otherwise(0.8))
    )
    return out.select("n_answer_id", "v_query_type", *checks, "hedging", "contradiction", "cites_line", confidence.alias("confidence"))
