"""Corpus and log jobs compared with plain-Python versions of the same rules.

The Python versions below read the Parquet files directly and apply each rule
line by line; the Spark jobs must produce exactly the same rows on the small
tables and on the copy with NULLs and repeated rows.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators.lineage import SQL_KEYWORDS
from ledgerlens.plans import lineage
from tests.conftest import data_root

DATASETS = ["sf0.001", "odd"]
NAME = r"(?:[A-Za-z0-9_$]+\.)*([A-Za-z0-9_$]+)"
WRITE = re.compile(r"\b(?:INSERT\s+INTO|UPDATE(?!\s+SET\b)|MERGE\s+INTO|DELETE\s+FROM)\s+" + NAME, re.I)
READ = re.compile(r"\b(?:FROM|USING|JOIN)\s+" + NAME, re.I)


def _rows(base, table):
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def _lines(text):
    parts = text.split("\n")
    return parts[:-1] if text.endswith("\n") else parts


def _blank_comments(text):
    out, i, n, quoted = [], 0, len(text), False
    while i < n:
        c = text[i]
        if quoted:
            out.append(c)
            quoted = c != "'"
            i += 1
        elif c == "'":
            quoted = True
            out.append(c)
            i += 1
        elif text.startswith("--", i):
            j = text.find("\n", i)
            j = n if j < 0 else j
            out.append(" " * (j - i))
            i = j
        elif text.startswith("/*", i):
            j = text.find("*/", i + 2)
            j = n if j < 0 else j + 2
            out.append("".join(ch if ch == "\n" else " " for ch in text[i:j]))
            i = j
        else:
            out.append(c)
            i += 1
    return "".join(out)


def _access(src):
    out = []
    for r in src:
        for no, line in enumerate(_lines(_blank_comments(r["text"])), 1):
            for m in WRITE.finditer(line):
                out.append((m.group(1).upper(), r["file_path"], no, "write", r["v_routine"]))
            for m in READ.finditer(WRITE.sub(" ", line)):
                out.append((m.group(1).upper(), r["file_path"], no, "read", r["v_routine"]))
    return out


def _got(df, cols):
    return {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.select(*cols).collect()}


@pytest.fixture(scope="module", params=DATASETS)
def base(request):
    return os.path.join(data_root(), request.param)


def test_source_lines(spark, base):
    exp = set()
    for r in _rows(base, "sql_sources"):
        lines = _lines(r["text"])
        declared = next((ln.split("-- schema:", 1)[1].strip().upper() for ln in lines[:40] if "-- schema:" in ln), "")
        schema = declared or r["v_schema"]
        routine = re.sub(r"\.sql$", "", r["file_path"].split("/")[-1], flags=re.I)
        exp |= {(r["file_path"], routine, schema, no, ln) for no, ln in enumerate(lines, 1)}
    got = _got(lineage.source_corpus_lines(spark, base), ["file_path", "routine", "schema", "line_no", "line"])
    assert got == exp


def test_table_index_edges_and_levels(spark, base):
    src = _rows(base, "sql_sources")
    acc = _access(src)
    assert _got(lineage.table_column_index(spark, base), ["table_name", "file_path", "line_no", "role"]) == {
        a[:4] for a in acc
    }
    writers = {(a[4], a[0]) for a in acc if a[3] == "write"}
    readers = {(a[4], a[0]) for a in acc if a[3] == "read"}
    edges = {(w, r, t) for w, t in writers for r, t2 in readers if t == t2}
    assert _got(lineage.routine_lineage_edges(spark, base), ["writer", "reader", "table_name"]) == edges
    nodes = sorted({r["v_routine"] for r in src})
    preds = {n: {w for w, r, _ in edges if r == n and w != n} for n in nodes}
    level, k = {}, 0
    while True:
        ready = [n for n in nodes if n not in level and preds[n] <= set(level)]
        if not ready:
            break
        level.update({n: k for n in ready})
        k += 1
    order = sorted(nodes, key=lambda n: (n not in level, level.get(n, 0), n.encode()))
    exp = {(n, level.get(n), n not in level, i) for i, n in enumerate(order, 1)}
    assert _got(lineage.routine_dependency_levels(spark, base), ["routine", "level", "in_cycle", "rank"]) == exp


def test_literal_codes(spark, base):
    exp = set()
    for r in _rows(base, "sql_sources"):
        for no, line in enumerate(_lines(_blank_comments(r["text"])), 1):
            for m in re.finditer(r"'(\d{9}|CAPH?\d{3,4})'", line):
                pre = line[: m.start()]
                if re.search(r"\bIN\s*\([^)]*$", pre, re.I):
                    role = "in_list_member"
                elif re.search(r"\bWHEN\b.*=\s*$", pre, re.I):
                    role = "case_when_source"
                elif re.search(r"\b(WHERE|AND|ON)\b", pre, re.I):
                    role = "filter"
                else:
                    role = "other"
                exp.add((m.group(1), r["file_path"], no, role))
    assert _got(lineage.literal_code_index(spark, base), ["code", "file_path", "line_no", "role"]) == exp


def test_call_graph(spark, base):
    src = _rows(base, "sql_sources")
    known = {r["v_routine"].upper() for r in src}
    calls = defaultdict(set)
    for r in src:
        own = re.sub(r"\.sql$", "", r["file_path"].split("/")[-1], flags=re.I).upper()
        text = re.sub(r"'(?:[^']|'')*'", "''", _blank_comments(r["text"]))
        for m in re.finditer(r"\b[A-Za-z_][\w$#]*\.([A-Za-z_][\w$#]*)\(", text):
            name = m.group(1).upper()
            if name not in SQL_KEYWORDS and name not in (own, r["v_routine"].upper()):
                calls[r["v_routine"].upper()].add(name)
    exp = set()
    for root in known:
        best = {}

        def walk(node, path, depth):
            if depth > 3:
                return
            for c in calls.get(node, ()):
                status = "circular" if c == root or c in path else ("resolved" if c in known else "not_found")
                if c not in best or depth < best[c][0]:
                    best[c] = (depth, status)
                if status == "resolved":
                    walk(c, path + [c], depth + 1)

        walk(root, [root], 1)
        exp |= {(root, c, d, s) for c, (d, s) in best.items()}
    assert _got(lineage.routine_call_graph(spark, base), ["caller", "callee", "depth", "status"]) == exp


def test_coverage(spark, base):
    src, tasks = _rows(base, "sql_sources"), _rows(base, "batch_tasks")
    exp = set()
    for ro in {t["v_routine"] for t in tasks} | {r["v_routine"] for r in src}:
        tk = [t for t in tasks if t["v_routine"] == ro]
        fs = [r for r in src if r["v_routine"] == ro]
        path = tuple(min(tk, key=lambda t: (t["v_batch"], t["n_position"]))["path"]) if tk else None
        n_stmt = sum(
            1 for r in fs for ln in _lines(_blank_comments(r["text"]))
            if re.search(r"\b(INSERT\s+INTO|UPDATE|MERGE\s+INTO|DELETE\s+FROM)\b", ln, re.I)
        )
        exp.add((ro, path, len({r["file_path"] for r in fs}), n_stmt, bool(tk) and not any(t["f_active"] for t in tk),
                 not tk, not fs, bool(fs) and max(len(r["text"]) for r in fs) < 50))
    cols = ["routine", "path", "n_files", "n_statements", "inactive", "unlisted", "missing", "placeholder"]
    assert _got(lineage.corpus_coverage(spark, base), cols) == exp


def test_logged_sql_and_run_summary(spark, base):
    log, seen = [], set()
    for x in _rows(base, "run_log"):
        key = tuple(x.values())
        if key not in seen:
            seen.add(key)
            log.append(x)
    msgs = [x for x in log if x["v_task_name"] is not None and re.match(r"^Task \S+ executing: ", x["v_message"])]
    first = {}
    for x in msgs:
        k = (x["d_log_ts"], x["n_log_id"])
        first[x["v_task_name"]] = min(first.get(x["v_task_name"], k), k)
    exp = set()
    for x in msgs:
        sql = x["v_message"].split("executing: ", 1)[1].split("\n", 1)[0].strip()
        kept = (x["d_log_ts"], x["n_log_id"]) == first[x["v_task_name"]]
        exp.add((x["n_log_id"], x["v_task_name"], sql, kept, None if kept else "duplicate"))
    cols = ["n_log_id", "v_task_name", "sql", "kept", "reason"]
    assert _got(lineage.harvest_logged_sql(spark, base), cols) == exp

    runs = defaultdict(list)
    for x in log:
        runs[x["v_batch_run_id"]].append(x["d_log_ts"])
    by_prefix = defaultdict(list)
    for rid, ts in runs.items():
        by_prefix["_".join(rid.split("_")[:3])].append((max(ts), rid.encode(), rid, min(ts), len(ts)))
    exp = {
        (p, rid, lo, hi, n)
        for p, lst in by_prefix.items()
        for hi, _, rid, lo, n in sorted(lst, reverse=True)[:10]
    }
    cols = ["batch_prefix", "v_batch_run_id", "first_ts", "last_ts", "n_messages"]
    assert _got(lineage.run_log_summary(spark, base), cols) == exp


def test_fingerprints(spark, base):
    src = _rows(base, "sql_sources")
    sources = spark.read.parquet(os.path.join(base, "sql_sources.parquet"))
    got = {r.file_path: r.fingerprint for r in lineage.current_fingerprints(sources).collect()}
    assert got == {r["file_path"]: hashlib.sha256(r["text"].encode("utf-8")).hexdigest()[:16] for r in src}
