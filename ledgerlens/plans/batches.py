"""Jobs over the task hierarchy: what became of each task, and what to run again."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import lineage as L
from ledgerlens.operators.graphs import waves
from ledgerlens.session import checkpoint_root, written
from ledgerlens.sources.warehouse import read_table


def batch_run_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """State, times, errors and row count of each task in each batch run.

    Covers the routines that a run logged and the active tasks of its batch. A message
    without a task name is ascribed to the routine that it names.
    """
    # Copies of a message share its id. They change no minimum or maximum, and errors are
    # counted by id, so messages need not be made distinct first.
    named = F.regexp_replace(F.regexp_extract("v_message", r"(?:Task |error in )(\S+)", 1), ":", "")
    is_error = F.upper("v_severity") == "ERROR"
    completed = F.col("v_message").contains(" completed rows=")
    n_rows = F.regexp_extract("v_message", r" completed rows=(\d+)", 1).try_cast("bigint")
    log = read_table(spark, base_dir, "run_log").select(
        "v_batch_run_id", F.coalesce("v_task_name", F.when(named != "", named)).alias("routine"), "d_log_ts", "n_log_id",
        F.when(is_error, "failed").when(completed, "completed").otherwise("running").alias("status"),
        F.when(is_error, F.col("n_log_id")).alias("error_id"),
        F.when(completed, F.struct("d_log_ts", "n_log_id", n_rows.alias("n_rows"))).alias("completion"),
    )
    logged = log.filter("routine IS NOT NULL").groupBy("v_batch_run_id", "routine").agg(
        F.max(F.struct("d_log_ts", "n_log_id", "status")).alias("last"),
        F.min("d_log_ts").alias("first_ts"), F.max("d_log_ts").alias("last_ts"),
        F.count_distinct("error_id").alias("n_errors"), F.max("completion").alias("completion"),
    )
    batch = F.array_join(F.slice(F.split("v_batch_run_id", "_"), 1, 3), "_")
    runs = log.select("v_batch_run_id").distinct().withColumn("v_batch", batch)
    tasks = read_table(spark, base_dir, "batch_tasks").filter("f_active").select("v_batch", F.col("v_routine").alias("routine"))
    scheduled = runs.join(tasks.distinct(), "v_batch").select("v_batch_run_id", "routine", F.lit(True).alias("scheduled"))
    return logged.join(scheduled, ["v_batch_run_id", "routine"], "full_outer").select(
        "v_batch_run_id", "routine", F.coalesce("scheduled", F.lit(False)).alias("scheduled"),
        F.coalesce("last.status", F.lit("not_started")).alias("status"), "first_ts", "last_ts",
        F.coalesce("n_errors", F.lit(0).cast("bigint")).alias("n_errors"), F.col("completion.n_rows").alias("n_rows"),
    )


BATCH_RUN_AUDIT_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (n_log_id) n_log_id, v_batch_run_id, d_log_ts, v_message, upper(v_severity) = 'ERROR' AS failed,
         coalesce(v_task_name, nullif(replace(regexp_extract(v_message, '(Task |error in )(\S+)', 2), ':', ''), '')) AS routine
  FROM run_log
), g AS (
  SELECT v_batch_run_id, routine, min(d_log_ts) AS first_ts, max(d_log_ts) AS last_ts, count(*) FILTER (failed) AS n_errors,
         arg_max(CASE WHEN failed THEN 'failed' WHEN v_message LIKE '% completed rows=%' THEN 'completed' ELSE 'running' END,
                 (d_log_ts, n_log_id)) AS status,
         arg_max(try_cast(regexp_extract(v_message, ' completed rows=(\d+)', 1) AS BIGINT), (d_log_ts, n_log_id))
           FILTER (v_message LIKE '% completed rows=%') AS n_rows
  FROM l WHERE routine IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT DISTINCT r.v_batch_run_id, t.v_routine AS routine
  FROM (SELECT DISTINCT v_batch_run_id FROM run_log) r JOIN batch_tasks t
    ON t.f_active AND t.v_batch = array_to_string(string_split(r.v_batch_run_id, '_')[1:3], '_')
)
SELECT coalesce(g.v_batch_run_id, s.v_batch_run_id) AS v_batch_run_id, coalesce(g.routine, s.routine) AS routine,
       s.routine IS NOT NULL AS scheduled, coalesce(status, 'not_started') AS status, first_ts, last_ts,
       coalesce(n_errors, 0) AS n_errors, n_rows
FROM g FULL JOIN s ON g.v_batch_run_id = s.v_batch_run_id AND g.routine = s.routine
"""


def downstream(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Routines that each start reaches over ``edges`` (writer, reader), with the fewest hops.

    Each step joins the routines found last with the edges, and drops pairs found before, so
    cycles end by themselves. A start is not listed as reached by itself.
    """
    checkpoint_root(edges.sparkSession)
    steps = edges.filter("writer <> reader").select(F.col("writer").alias("affected"), "reader").distinct().checkpoint()
    last = starts.select("changed", F.col("changed").alias("affected"), F.lit(0).alias("hops")).distinct().checkpoint()
    found = last
    for hops in count(1):
        new = last.join(steps, "affected").select("changed", F.col("reader").alias("affected")).distinct()
        last = new.join(found, ["changed", "affected"], "left_anti").withColumn("hops", F.lit(hops)).checkpoint()
        if last.isEmpty():
            return found.filter("hops > 0")
        found = found.union(last)


def change_impact(edges: DataFrame, changed: DataFrame, tasks: DataFrame) -> DataFrame:
    """Routines downstream of each changed one, and the batches that run them.

    ``changed`` has ``changed``, the routine's name; ``tasks`` is the task hierarchy.
    """
    batches = tasks.filter("f_active").groupBy(F.col("v_routine").alias("affected")).agg(
        F.array_sort(F.collect_set("v_batch")).alias("batches")
    )
    return downstream(edges, changed).join(batches, "affected", "left").select(
        "changed", "affected", "hops", F.coalesce("batches", F.array().cast("array<string>")).alias("batches")
    )


def batch_run_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each batch, the waves in which its routines can run in parallel, the cycles among them, and late inputs.

    A routine needs those of its batch that write a table it reads, and those it calls.
    ``late_inputs`` are writers outside its cycle that are not scheduled before it.
    """
    sources = read_table(spark, base_dir, "sql_sources")
    tasks = read_table(spark, base_dir, "batch_tasks").filter("f_active").join(sources.select("v_routine").distinct(), "v_routine", "left_semi")
    placed = written(tasks.groupBy("v_batch", F.col("v_routine").alias("node")).agg(F.min("n_position").alias("position")), "batch_nodes")
    lines = L.code_lines(sources)
    writers = written(L.lineage_edges(L.table_access(lines)).filter("writer != reader").select(F.col("writer").alias("src"), F.col("reader").alias("dst")).distinct(), "batch_writers")
    names = sources.select("v_routine", F.upper("v_routine").alias("name")).distinct()
    calls = L.call_edges(lines).join(names.withColumnsRenamed({"v_routine": "src", "name": "callee"}), "callee").join(
        names.withColumnsRenamed({"v_routine": "dst", "name": "caller"}), "caller").select("src", "dst")

    def within_batch(edges: DataFrame) -> DataFrame:
        end = lambda name: placed.select("v_batch", F.col("node").alias(name), F.col("position").alias(f"{name}_position"))
        return edges.join(end("src"), "src").join(end("dst"), ["v_batch", "dst"])

    plan = written(waves(placed, within_batch(writers.union(calls)), ["v_batch"]), "batch_waves")
    cycle = lambda name: plan.select("v_batch", F.col("node").alias(name), F.coalesce("cycle", "node").alias(f"{name}_cycle"))
    late = within_batch(writers).filter("src_position >= dst_position").join(cycle("src"), ["v_batch", "src"]).join(cycle("dst"), ["v_batch", "dst"])
    late = late.filter("src_cycle != dst_cycle").groupBy("v_batch", F.col("dst").alias("node")).agg(F.array_sort(F.collect_set("src")).alias("late_inputs"))
    return plan.join(late, ["v_batch", "node"], "left").select(
        "v_batch", F.col("node").alias("v_routine"), "wave", "cycle", F.coalesce("late_inputs", F.array().cast("array<string>")).alias("late_inputs"))
