"""Reading the daily job's own run logs.

A run's lines, ordered by ``line_no``, fall into step sections: a section
runs from a header ``[+] step N/11 <title>`` to the line before the next
header or the run's end.  A step succeeded when the last word of its last
non-blank line is the step's success word.  Sections are numbered with a
running count of headers over each run's lines (a run holds tens of
lines), then summarised with one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Steps of the daily job, in order.
STEPS = 11

# Last word of a successful step's status line, by step number: steps 1-3
# and 7-10 print "Completed!", steps 4-6 (the load and the first two
# reports) end with "Time taken: ... seconds", and step 11 ends by opening
# the chart web page.
SUCCESS_WORD = {
    1: "Completed!",
    2: "Completed!",
    3: "Completed!",
    4: "seconds",
    5: "seconds",
    6: "seconds",
    7: "Completed!",
    8: "Completed!",
    9: "Completed!",
    10: "Completed!",
    11: "WebPage",
}

HEADER_PATTERN = r"^\[\+\] step (\d+)/11"


def _success_word(step: F.Column) -> F.Column:
    expr = F.when(F.lit(False), F.lit(None))
    for n, word in SUCCESS_WORD.items():
        expr = expr.when(step == n, F.lit(word))
    return expr


def step_sections(run_log: DataFrame) -> DataFrame:
    """One row per step section of every run.

    Columns: runner, run_id, section (1, 2, ... within the run), step,
    started_at, ended_at, seconds, ok, last_line (the section's last
    non-blank line with trailing white space removed).
    """
    header_step = F.regexp_extract("text", HEADER_PATTERN, 1)
    is_header = F.col("text").rlike(HEADER_PATTERN)
    in_run = Window.partitionBy("run_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = run_log.select(
        "runner",
        "run_id",
        "line_no",
        "logged_at",
        "text",
        F.when(is_header, header_step.cast("int")).alias("header_step"),
        F.sum(is_header.cast("int")).over(in_run).alias("section"),
    ).where(F.col("section") > 0)
    non_blank = F.col("text").rlike(r"\S")
    sections = lines.groupBy("runner", "run_id", "section").agg(
        F.max("header_step").alias("step"),
        F.min_by("logged_at", "line_no").alias("started_at"),
        F.max_by("logged_at", "line_no").alias("ended_at"),
        F.max_by(
            F.regexp_replace("text", r"\s+$", ""), F.when(non_blank, F.col("line_no"))
        ).alias("last_line"),
    )
    last_word = F.regexp_extract("last_line", r"(\S+)$", 1)
    return sections.select(
        "runner",
        "run_id",
        "section",
        F.col("step").cast("int").alias("step"),
        "started_at",
        "ended_at",
        F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000).cast("bigint").alias("seconds"),
        F.coalesce(last_word == _success_word(F.col("step")), F.lit(False)).alias("ok"),
        "last_line",
    )


def run_step_durations(run_log: DataFrame) -> DataFrame:
    """Per run and step: start, end, whole seconds and success."""
    return step_sections(run_log).select(
        "runner", "run_id", "step", "started_at", "ended_at", "seconds", "ok"
    )


def step_failure_rates(run_log: DataFrame) -> DataFrame:
    """Per step: sections over all runs, failed ones and the failure rate."""
    return (
        step_sections(run_log)
        .groupBy("step")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failures"))
        .withColumn("failure_rate", F.col("failures").cast("double") / F.col("attempts"))
    )


def resume_failed_run(run_log: DataFrame) -> DataFrame:
    """Per runner: the step its next run starts from, after its latest run.

    The latest run is the one with the greatest first ``logged_at`` (ties
    to the greater run_id).  The next run starts at the first step of that
    run that did not succeed, else after its last step (step 1 after
    step 11).  ``failed_line`` is the failing section's last non-blank line.
    """
    runs = run_log.groupBy("runner", "run_id").agg(F.min("logged_at").alias("first_at"))
    latest = runs.groupBy("runner").agg(
        F.max(F.struct("first_at", "run_id")).getField("run_id").alias("run_id")
    )
    sections = step_sections(run_log).join(latest, ["runner", "run_id"], "left_semi")
    per_run = sections.groupBy("runner", "run_id").agg(
        F.min(F.when(~F.col("ok"), F.struct("section", "step", "last_line"))).alias("failed"),
        F.max_by("step", "section").alias("last_step"),
    )
    after_last = F.when(F.col("last_step") >= STEPS, F.lit(1)).otherwise(F.col("last_step") + 1)
    return latest.join(per_run, ["runner", "run_id"], "left").select(
        "runner",
        "run_id",
        F.coalesce(F.col("failed.step"), after_last, F.lit(1)).cast("int").alias("resume_step"),
        F.col("failed.last_line").alias("failed_line"),
    )


_SECTIONS_SQL = r"""
WITH lines AS (
  SELECT runner, run_id, line_no, logged_at, text,
         CASE WHEN regexp_matches(text, '^\[\+\] step (\d+)/11')
              THEN CAST(regexp_extract(text, '^\[\+\] step (\d+)/11', 1) AS INTEGER) END AS hstep,
         sum(CASE WHEN regexp_matches(text, '^\[\+\] step (\d+)/11') THEN 1 ELSE 0 END)
           OVER (PARTITION BY run_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS section
  FROM run_log),
sec AS (
  SELECT runner, run_id, section, max(hstep) AS step, arg_min(logged_at, line_no) AS started_at,
         arg_max(logged_at, line_no) AS ended_at,
         arg_max(regexp_replace(text, '\s+$', ''), line_no) FILTER (WHERE regexp_matches(text, '\S')) AS last_line
  FROM lines WHERE section > 0 GROUP BY runner, run_id, section)
SELECT runner, run_id, section, step, started_at, ended_at,
       CAST(epoch(ended_at) - epoch(started_at) AS BIGINT) AS seconds,
       coalesce(regexp_extract(last_line, '(\S+)$', 1) =
                CASE WHEN step IN (4, 5, 6) THEN 'seconds' WHEN step = 11 THEN 'WebPage' ELSE 'Completed!' END,
                false) AS ok,
       last_line
FROM sec
"""

RUN_STEP_DURATIONS_SQL = f"""
SELECT runner, run_id, step, started_at, ended_at, seconds, ok FROM ({_SECTIONS_SQL})
"""

STEP_FAILURE_RATES_SQL = f"""
SELECT step, count(*) AS attempts, count(*) FILTER (WHERE NOT ok) AS failures,
       (count(*) FILTER (WHERE NOT ok))::DOUBLE / count(*) AS failure_rate
FROM ({_SECTIONS_SQL}) GROUP BY step
"""

RESUME_FAILED_RUN_SQL = f"""
WITH runs AS (SELECT runner, run_id, min(logged_at) AS first_at FROM run_log GROUP BY 1, 2),
latest AS (SELECT runner, arg_max(run_id, (first_at, run_id)) AS run_id FROM runs GROUP BY 1),
sec AS (SELECT * FROM ({_SECTIONS_SQL}) WHERE run_id IN (SELECT run_id FROM latest)),
failed AS (SELECT run_id, arg_min(step, section) AS step, arg_min(last_line, section) AS failed_line
           FROM sec WHERE NOT ok GROUP BY 1),
last AS (SELECT run_id, arg_max(step, section) AS last_step FROM sec GROUP BY 1)
SELECT l.runner, l.run_id,
       CAST(coalesce(f.step, CASE WHEN la.last_step >= 11 THEN 1 ELSE la.last_step + 1 END, 1) AS INTEGER) AS resume_step,
       f.failed_line
FROM latest l LEFT JOIN failed f USING (run_id) LEFT JOIN last la USING (run_id)
"""
