"""Statements of stored routines: their spans, what they assign, and under which conditions.

Each source file is scanned on its own, so the work spreads over the files. Two views of a
text keep every character in its place: ``masked`` has quoted texts blanked, and ``outer``
also has everything inside brackets blanked. Words are looked up in a view, and the text
between them is then cut from the original.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A table or variable name: letters, digits, '_' and '$', optionally qualified
# by a schema; group 1 keeps the part after the last dot.
NAME = r"(?:[A-Za-z0-9_$]+\.)*([A-Za-z0-9_$]+)"

# Comment blanking: the text is cut into tokens (quoted literals, line and
# block comments, runs of other text); comment tokens have every character
# but newlines replaced by a blank, so line numbers and columns are kept and
# text inside quotes is never taken for a comment.
_TOKEN = r"'(?:[^']|'')*(?:'|\z)|--[^\n]*|/\*[\s\S]*?(?:\*/|\z)|[^'/-]+|[\s\S]"


def blank_comments(text: Column) -> Column:
    """``text`` with ``--`` and ``/* */`` comments blanked, quotes respected."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    blanked = F.transform(
        tokens,
        lambda t: F.when(
            t.startswith("--") | t.startswith("/*"), F.regexp_replace(t, r"[^\n]", " ")
        ).otherwise(t),
    )
    return F.array_join(blanked, "")


_QUOTED = re.compile(r"'(?:[^']|'')*(?:'|\Z)")
_BRACKET = re.compile(r"[()]")
_GAP = re.compile(r"('(?:[^']|'')*')|\s+")


def masked(code: str) -> str:
    """``code`` with the content of quoted texts blanked."""
    return _QUOTED.sub(lambda m: re.sub(r"[^\n']", " ", m.group()), code)


def outer(text: str) -> str:
    """Masked ``text`` with the content of its outermost brackets blanked."""
    out, depth, last = [], 0, 0
    for m in _BRACKET.finditer(text):
        before = text[last : m.start()]
        out.append(before if depth == 0 else " " * len(before))
        opens = m.group() == "("
        out.append(m.group() if depth == (0 if opens else 1) else " ")
        depth = depth + 1 if opens else max(depth - 1, 0)
        last = m.end()
    rest = text[last:]
    return "".join(out) + (rest if depth == 0 else " " * len(rest))


def tidy(text: str) -> str:
    """``text`` without blanks around it, and with single blanks outside quotes."""
    return _GAP.sub(lambda m: m.group(1) or " ", text.strip())


def _per_row(scan: Callable[..., list[tuple]], columns: list[str], names: list[str]):
    """A function for ``mapInPandas`` that calls ``scan`` with the ``columns`` of each row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [row for values in zip(*(batch[c] for c in columns)) for row in scan(*values)]
            yield pd.DataFrame(found, columns=names, dtype=object)

    return run


def _scanned(df: DataFrame, scan: Callable[..., list[tuple]], schema: str) -> DataFrame:
    names = [field.strip().split(" ")[0] for field in schema.split(",")]
    return df.mapInPandas(_per_row(scan, df.columns, names), schema)


# ---------------------------------------------------------------------------
# Spans
# ---------------------------------------------------------------------------

_START = re.compile(
    r"^[^\S\n]*(?:(INSERT|UPDATE|MERGE|DELETE)\b|((?:[A-Za-z_][\w$#]*\.)*[A-Za-z_][\w$#]*)[^\S\n]*:=)", re.I | re.M
)
_TARGET = re.compile(r"\s*(?:INSERT\s+INTO|UPDATE(?!\s+SET\b)|MERGE\s+INTO|DELETE\s+FROM)\s+" + NAME, re.I)
_DELETE = re.compile(r"\bDELETE\s+FROM\s+" + NAME, re.I)
_READ = re.compile(r"\b(?:FROM|USING|JOIN)\s+" + NAME, re.I)
_IF = re.compile(r"\bEND\s+IF\b|\bIF\b([^;]*?)\bTHEN\b", re.I)
_LOOP = re.compile(r"\b(END\s+)?LOOP\b", re.I)
_COMMIT = re.compile(r"\s*COMMIT\b", re.I)
_MONTH = re.compile(
    r"EXTRACT\s*\(\s*MONTH\s+FROM[^)]*\)\s*(?:=|<>|!=|<=|>=|<|>)\s*(\d+)"
    r"|(\d+)\s*(?:=|<>|!=|<=|>=|<|>)\s*EXTRACT\s*\(\s*MONTH\b",
    re.I,
)

STATEMENT_SCHEMA = (
    "file_path string, line_start int, line_end int, kind string, target string, sources array<string>, "
    "month_guard int, in_loop boolean, committed boolean, body string, error string"
)


def _month_guards(text: str) -> tuple[list[int], list[int | None]]:
    """Positions from which another month applies, and the month (None: any)."""
    at, months, open_ifs = [0], [None], []
    for m in _IF.finditer(text):
        if m.group(1) is not None:
            month = _MONTH.search(m.group(1))
            open_ifs.append(int(month.group(1) or month.group(2)) if month else None)
        elif open_ifs:
            open_ifs.pop()
        at.append(m.end())
        months.append(next((month for month in reversed(open_ifs) if month is not None), None))
    return at, months


def _loop_depths(text: str) -> tuple[list[int], list[int]]:
    """Positions from which another number of loops is open, and that number."""
    at, depths = [0], [0]
    for m in _LOOP.finditer(text):
        at.append(m.end())
        depths.append(max(depths[-1] - 1, 0) if m.group(1) else depths[-1] + 1)
    return at, depths


def _statements(path: str, code: str | None) -> list[tuple]:
    if code is None:
        return [(path, *[None] * 9, "file without text")]
    text = masked(code)
    newlines = [m.start() for m in re.finditer("\n", text)]
    guard_at, months = _month_guards(text)
    loop_at, depths = _loop_depths(text)
    rows = []
    for m in _START.finditer(text):
        start = m.start()
        semicolon = text.find(";", start)
        end = semicolon if semicolon >= 0 else len(text.removesuffix("\n"))
        span = text[start:end]
        if m.group(1):
            kind, found = m.group(1).upper(), _TARGET.match(span)
            target = found.group(1).upper() if found else None
        else:
            kind, target = "ASSIGN", m.group(2).split(".")[-1].upper()
        rows.append((
            path, bisect_right(newlines, start - 1) + 1, bisect_right(newlines, end - 1) + 1, kind, target,
            sorted({name.upper() for name in _READ.findall(_DELETE.sub(" ", span))}),
            months[bisect_right(guard_at, start) - 1], depths[bisect_right(loop_at, start) - 1] > 0,
            semicolon >= 0 and bool(_COMMIT.match(text, semicolon + 1)), code[start:end], None,
        ))
    return rows


def extract_statements(sources: DataFrame) -> DataFrame:
    """Insert, update, merge, delete and scalar-assignment statements of every file.

    Comments are blanked first (line numbers kept). A statement starts on a
    line whose first word is ``INSERT``, ``UPDATE``, ``MERGE`` or ``DELETE``, or
    whose first token is an identifier followed by ``:=``; it ends at the first
    ``;`` outside quotes at or after its start, else on the last line.
    ``target`` is the written table (or assigned variable), ``sources`` the
    sorted distinct names after ``FROM``, ``JOIN`` or ``USING`` in the span (the
    table of ``DELETE FROM`` excluded), ``month_guard`` the month number of an
    enclosing ``IF`` on ``EXTRACT(MONTH ...)``, ``in_loop`` tells whether a loop
    encloses it, ``committed`` whether ``COMMIT`` follows it, and ``body`` is the
    comment-blanked text. A file without text gives a row with ``error``.
    """
    docs = sources.select("file_path", blank_comments(F.col("text")).alias("code"))
    return _scanned(docs, _statements, STATEMENT_SCHEMA)


# ---------------------------------------------------------------------------
# Assignments
# ---------------------------------------------------------------------------

_SET = re.compile(
    r"\bSET\b(.*?)(?=\bWHERE\b|\bWHEN\s+(?:NOT\s+)?MATCHED\b|\bDELETE\b|\bRETURNING\b|\Z)", re.I | re.S
)
_INSERT = re.compile(r"\bINSERT\b(?:\s+INTO\s+[\w$.]+)?\s*\(([^)]*)\)(?:\s*VALUES\s*\(([^)]*)\))?", re.I)
_SELECT = re.compile(r"\bSELECT\b(?:\s+(?:DISTINCT|ALL)\b)?(.*?)(?=\bFROM\b|\Z)", re.I | re.S)
_ALIAS = re.compile(r"\s+AS\s+[\w$]+\s*$", re.I)


def _items(code: str) -> list[str]:
    """Pieces of ``code`` between commas outside brackets and quotes."""
    cuts = [-1, *(m.start() for m in re.finditer(",", outer(masked(code)))), len(code)]
    return [tidy(code[a + 1 : b]) for a, b in zip(cuts, cuts[1:])]


def _columns(code: str) -> list[str]:
    """Upper-cased column names of a comma-separated list, without prefixes."""
    return [item.split(".")[-1].strip().upper() for item in _items(code.strip().strip("()"))]


def _selected(code: str) -> list[list[str]]:
    """The expressions of each select list outside brackets."""
    return [[_ALIAS.sub("", e) for e in _items(code[slice(*m.span(1))])] for m in _SELECT.finditer(outer(masked(code)))]


def assigned(kind: str, target: str | None, body: str) -> list[tuple[str, str | None]]:
    """Columns that a statement writes, each with its expression (None where it can't be told)."""
    if kind == "ASSIGN":
        return [(target, tidy(body.split(":=", 1)[1]))]
    view, pairs = outer(masked(body)), []

    def pair(columns: list[str], lists: list[list[str]]) -> None:
        fitting = [values for values in lists if len(values) == len(columns)]
        pairs.extend((c, e) for values in fitting or [[None] * len(columns)] for c, e in zip(columns, values))

    for m in _SET.finditer(view) if kind in ("UPDATE", "MERGE") else ():
        for item in _items(body[slice(*m.span(1))]):
            left, equals, right = item.partition("=")
            if equals and left.startswith("("):
                pair(_columns(left), _selected(right.strip()[1:-1]))
            elif equals:
                pairs.append((_columns(left)[0], right.strip()))
    for m in _INSERT.finditer(view) if kind in ("INSERT", "MERGE") else ():
        values = [_items(body[slice(*m.span(2))])] if m.group(2) is not None else _selected(body[m.end() :])
        pair(_columns(body[slice(*m.span(1))]), values)
    return list(dict.fromkeys(pairs))


def assigned_columns(statements: DataFrame) -> DataFrame:
    """``file_path, line_start, column_name, expression`` of all that the statements write."""

    def scan(path: str, line: int, kind: str, target: str | None, body: str) -> list[tuple]:
        return [(path, line, *pair) for pair in assigned(kind, target, body)]

    return _scanned(
        statements.select("file_path", "line_start", "kind", "target", "body"), scan,
        "file_path string, line_start int, column_name string, expression string",
    )


_INTO = re.compile(
    r"\b(SELECT(?:\s+(?:DISTINCT|UNIQUE|ALL))?|RETURNING|FETCH|EXECUTE\s+IMMEDIATE)\b((?:(?!\bFROM\b).)*?)"
    r"(?:\bBULK\s+COLLECT\s+)?(?<!\bINSERT\s)(?<!\bMERGE\s)\bINTO\b(.*?)(?=\b(?:FROM|USING|LIMIT)\b|\Z)", re.I | re.S
)
_PLAIN = r"(?!(?:AS|IS|BEGIN|DECLARE|THEN|ELSE|LOOP|DEFAULT)\b)[A-Za-z_]"
_GIVEN = re.compile(
    rf"(?<![\w$#])({_PLAIN}[\w$#]*)((?:\s+{_PLAIN}[\w$#.%]*(?:\s*\([^()]*\))?){{0,6}})\s*(?::=|\bDEFAULT\b)", re.I
)
_STOP = re.compile(r"[(),;]")


def _value_end(text: str, start: int) -> int:
    """Where the expression from ``start`` on ends: at a comma or bracket that it does not open, or a semicolon."""
    depth = 0
    for m in _STOP.finditer(text, start):
        if m.group() == ";" or (depth == 0 and m.group() != "("):
            return m.start()
        depth += {"(": 1, ")": -1}.get(m.group(), 0)
    return len(text)


def _variable_values(path: str, code: str | None) -> list[tuple]:
    text = masked(code or "")
    newlines = [m.start() for m in re.finditer("\n", text)]
    line = lambda at: bisect_right(newlines, at - 1) + 1
    rows = []
    for part in re.finditer(r"[^;]+", text):
        for m in _INTO.finditer(outer(part.group())):
            cut = lambda k: code[part.start() + m.start(k) : part.start() + m.end(k)]
            targets, values = _columns(cut(3)), _items(cut(2))
            if len(values) != len(targets):
                values = [tidy(cut(2))] * len(targets)
            span = line(part.start() + m.start()), line(part.end() - 1)
            rows += [(path, *span, m.group(1).split()[0].upper(), *pair) for pair in zip(targets, values)]
    known = {m.end() for m in _START.finditer(text) if m.group(2)}
    for m in _GIVEN.finditer(text):
        if m.end() not in known:
            end = _value_end(text, m.end())
            kind = "CONTROL" if m.group(2) else "ASSIGN"
            rows.append((path, line(m.start()), line(end - 1), kind, m.group(1).upper(), tidy(code[m.end() : end])))
    return rows


def variable_values(sources: DataFrame) -> DataFrame:
    """Values that variables get other than by an assignment at the start of a line.

    These are ``INTO`` after ``SELECT``, ``RETURNING``, ``FETCH`` and ``EXECUTE IMMEDIATE``
    (``kind`` is that first word), declarations with a value (``CONTROL``) and assignments
    within a line (``ASSIGN``).
    """
    docs = sources.select("file_path", blank_comments(F.col("text")).alias("code"))
    return _scanned(
        docs, _variable_values,
        "file_path string, line_start int, line_end int, kind string, column_name string, expression string",
    )


# ---------------------------------------------------------------------------
# Conditions
# ---------------------------------------------------------------------------

_UNION = re.compile(r"\bUNION(\s+ALL)?\b", re.I)
_WHERE = re.compile(
    r"\bWHERE\b(.*?)(?=\b(?:GROUP|HAVING|ORDER|UNION|MINUS|INTERSECT|WHEN|RETURNING)\b|\Z)", re.I | re.S
)
_AND = re.compile(r"\b(?:(BETWEEN)|AND)\b", re.I)


def _conditions(code: str) -> list[str]:
    """The parts of an arm's ``WHERE`` clause that must all hold."""
    view = outer(masked(code))
    where = _WHERE.search(view)
    if not where:
        return []
    parts, start, between = [], where.start(1), False
    for m in _AND.finditer(view, *where.span(1)):
        if m.group(1):
            between = True
        elif between:
            between = False
        else:
            parts.append(code[start : m.start()])
            start = m.end()
    return [tidy(part) for part in [*parts, code[start : where.end(1)]]]


def arm_conditions(statements: DataFrame) -> DataFrame:
    """One row per arm of each statement: ``arm``, ``union_type`` and ``conditions``.

    An insert has one arm per select that ``UNION`` or ``UNION ALL`` joins outside brackets;
    any other statement has one arm. Conditions are the parts of the arm's ``WHERE`` clause
    between each ``AND``.
    """

    def scan(path: str, line: int, kind: str, body: str) -> list[tuple]:
        unions = list(_UNION.finditer(outer(masked(body)))) if kind == "INSERT" else []
        starts = [0, *(m.end() for m in unions)]
        ends = [*(m.start() for m in unions), len(body)]
        types = [None, *("UNION ALL" if m.group(1) else "UNION" for m in unions)]
        return [(path, line, n, t, _conditions(body[a:b])) for n, (t, a, b) in enumerate(zip(types, starts, ends), 1)]

    return _scanned(
        statements.select("file_path", "line_start", "kind", "body"), scan,
        "file_path string, line_start int, arm int, union_type string, conditions array<string>",
    )


# ---------------------------------------------------------------------------
# Branches of conditional expressions
# ---------------------------------------------------------------------------

_BRANCHING = re.compile(r"\bEND(?:\s+CASE)?\b|\b(?:CASE|WHEN|THEN|ELSE)\b|\bDECODE\s*\(|[(),]", re.I)
_LITERAL = re.compile(r"'(?:[^']|'')*'|[+-]?\s*(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?")
_COMPARISON = re.compile(r"[<>!^~]=?|=|\b(?:AND|OR|NOT|IN|IS|LIKE|BETWEEN|EXISTS)\b", re.I)


def _compares_with_literal(condition: str) -> bool:
    """Whether a condition is one ``=`` comparison with a literal on its right."""
    found = list(_COMPARISON.finditer(outer(masked(condition))))
    return [m.group() for m in found] == ["="] and bool(_LITERAL.fullmatch(condition[found[0].end() :].strip()))


def _expressions(code: str) -> list[tuple[int, list[tuple[str, str]]]]:
    """Start of each ``CASE`` and ``DECODE`` with its pieces: the word before a piece, and the piece."""
    found, open_marks = [], []
    for m in _BRANCHING.finditer(masked(code)):
        word = m.group().upper().rstrip("( \t\r\n") or "("
        top = open_marks[-1][0][0] if open_marks else None
        if word in ("CASE", "DECODE", "("):
            open_marks.append([(word, m.start(), m.end())])
        elif (word == "," and top == "DECODE") or (word in ("WHEN", "THEN", "ELSE") and top == "CASE"):
            open_marks[-1].append((word, m.start(), m.end()))
        elif (word == ")" and top in ("DECODE", "(")) or (word.startswith("END") and top == "CASE"):
            marks = [*open_marks.pop(), (word, m.start(), m.end())]
            if top != "(":
                pieces = [(a[0], tidy(code[a[2] : b[1]])) for a, b in zip(marks, marks[1:])]
                found.append((marks[0][1], pieces))
    return sorted(found)


def _branches(pieces: list[tuple[str, str]]) -> list[tuple[str | None, str, bool]]:
    """Condition, result and whether both are set by literals, per branch."""
    (word, subject), rest = pieces[0], [text for _, text in pieces[1:]]
    pairs = list(zip(rest[::2], rest[1::2]))
    default = [(None, rest[-1], False)] if len(rest) % 2 else []
    if subject:
        tests = [(f"{subject} = {value}", result, bool(_LITERAL.fullmatch(value))) for value, result in pairs]
    else:
        tests = [(condition, result, _compares_with_literal(condition)) for condition, result in pairs]
    return [(c, r, fixed and bool(_LITERAL.fullmatch(r))) for c, r, fixed in tests] + default


def expression_branches(texts: DataFrame) -> DataFrame:
    """Every branch of the ``CASE`` and ``DECODE`` expressions in comment-free texts.

    ``texts`` has ``file_path``, ``line_start`` (the line of the text's first character) and
    ``code``. Expressions, nested ones too, are numbered by their start, branches in text order.
    A default branch has no condition. ``is_override``: one ``=`` comparison with a literal
    decides, and the result is a literal.
    """

    def scan(path: str, line: int, code: str | None) -> list[tuple]:
        return [
            (path, line, number, n, line + code.count("\n", 0, start), *branch)
            for number, (start, pieces) in enumerate(_expressions(code or ""), 1)
            for n, branch in enumerate(_branches(pieces), 1)
        ]

    return _scanned(
        texts.select("file_path", "line_start", "code"), scan,
        "file_path string, line_start int, expr_no int, branch_no int, line_no int, condition string, "
        "result string, is_override boolean",
    )
