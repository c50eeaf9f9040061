"""Run-log jobs against DuckDB statements."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clickpulse import jobs
from clickpulse.plans import runlog
from tests.oracle import assert_same, duck

CASES = [
    (jobs.run_step_durations, runlog.RUN_STEP_DURATIONS_SQL),
    (jobs.step_failure_rates, runlog.STEP_FAILURE_RATES_SQL),
    (jobs.resume_failed_run, runlog.RESUME_FAILED_RUN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql, digits=6)


def test_resume_rules_on_made_up_runs(spark):
    import datetime as dt

    t = dt.datetime(2026, 9, 1, 0, 0, 0)
    # made-up log lines for the test
    rows = [
        ("r1", 1, 0, t, "[+] step 1/11 generate events"),
        ("r1", 1, 1, t, "[+] Completed!"),
        ("r1", 1, 2, t, "[+] step 2/11 copy"),
        ("r1", 1, 3, t, "Error: boom   "),
        ("r2", 2, 0, t, "[+] step 10/11 build charts"),
        ("r2", 2, 1, t, "[+] Completed!  "),
        ("r2", 2, 2, t, "[+] step 11/11 open chart page"),
        ("r2", 2, 3, t, "[+] Opening Chart WebPage"),
        ("r2", 2, 4, t, ""),
        ("r3", 3, 0, t, "[+] step 4/11 load"),
        ("r3", 3, 1, t, "Time taken: 2.5 seconds"),
        ("r3", 3, 2, t, "[+] step 5/11 report"),
        ("r3", 4, 0, t - dt.timedelta(days=1), "[+] step 1/11 generate"),
    ]
    log = spark.createDataFrame(
        rows, "runner string, run_id bigint, line_no int, logged_at timestamp, text string"
    )
    got = {tuple(r) for r in runlog.resume_failed_run(log).collect()}
    assert got == {("r1", 1, 2, "Error: boom"), ("r2", 2, 1, None), ("r3", 3, 5, "[+] step 5/11 report")}


def test_a_step_starts_when_its_header_says(spark):
    # Made-up log of a machine whose clock steps back within a step.
    lines = [(0, "2026-09-01 01:00:10", "[+] step 1/11 generate"), (1, "2026-09-01 01:00:05", "working"), (2, "2026-09-01 01:00:20", "Completed!")]
    rows = [("r", 1, n, dt.datetime.fromisoformat(at), text) for n, at, text in lines]
    log = spark.createDataFrame(rows, "runner string, run_id long, line_no int, logged_at timestamp, text string")
    found = runlog.run_step_durations(log).first()
    assert found.started_at == dt.datetime(2026, 9, 1, 1, 0, 10) and found.seconds == 10 and found.ok
