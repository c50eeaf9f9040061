"""The click table in files: appends, merges, readers at work and stopped runs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import Row

from clickpulse.sources.click_files import EVENTS, ClickFiles, merge_groups
from tests.oracle import rows_of_spark

# Made-up locations, with signs that paths encode.
PLACES = ["Eastbrook", "", None, "a+b c", "50%/[x]*", "Zürich=1", "007", "7"]


def clicks(day: int) -> list[tuple]:
    return [(f"u{i % 3}", None, "view", "http://x/view?tea", "", None, f"2026-05-{day:02}", PLACES[i % (3 + day)]) for i in range(30)]


def filled(spark, root: str, days: int = 5) -> tuple[ClickFiles, Counter]:
    table, want = ClickFiles(spark, root), Counter()
    for day in range(1, days + 1):
        table.append(spark.createDataFrame(clicks(day), EVENTS))
        want.update((*c[:7], c[7] or None) for c in clicks(day))
    return table, want


def test_merge_keeps_every_row_and_leaves_one_small_file_per_location(spark, tmp_dir):
    table, want = filled(spark, f"{tmp_dir}/clicks")
    at_work, old_files = table.rows(), [f.path for f in table.files().collect()]
    assert rows_of_spark(table.rows()) == want
    report = {r.location: r for r in table.compact().collect()}
    assert rows_of_spark(table.rows()) == rows_of_spark(at_work) == want
    per_place = Counter()
    for row, n in want.items():
        per_place[row[7]] += n
    assert {p: (r.rows_before, r.rows_after, r.files_after) for p, r in report.items()} == {p: (n, n, 1) for p, n in per_place.items()}
    assert sum(r.files_before for r in report.values()) == len(old_files) > len(report)
    again = table.compact().collect()
    assert all(r.files_before == r.files_after == 1 for r in again) and len(again) == len(report)


def test_files_reach_the_target_size(spark, tmp_dir):
    table, want = filled(spark, f"{tmp_dir}/clicks")
    target = 8_000
    report = table.compact(target / 1024 / 1024).collect()
    small = Counter(f.location for f in table.files().collect() if f.bytes < target / 4)
    assert rows_of_spark(table.rows()) == want and max(small.values(), default=0) <= 1
    assert all(r.files_after <= r.files_before for r in report)


def test_a_merge_stopped_midway_changes_nothing(spark, tmp_dir, monkeypatch):
    table, want = filled(spark, f"{tmp_dir}/clicks", days=2)
    before = rows_of_spark(table.files())

    def lost(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(ClickFiles, "_publish", lost)
        with pytest.raises(RuntimeError, match="lost"):
            table.compact()
    assert rows_of_spark(table.files()) == before and rows_of_spark(table.rows()) == want
    table.compact()
    assert rows_of_spark(table.rows()) == want


def test_a_table_without_files_is_empty(spark, tmp_dir):
    table = ClickFiles(spark, os.path.join(tmp_dir, "none"))
    assert table.rows().isEmpty() and table.compact().isEmpty()


def test_groups_hold_the_target_or_all_small_files():
    files = [Row(location=p, path=f"{p}{i}", bytes=b, rows=1) for p, sizes in {"a": [20] * 12, "b": [20, 200], "c": [1, 1], None: [24] * 9}.items() for i, b in enumerate(sizes)]
    groups = merge_groups(files, 100)
    assert [(g[0].location, len(g)) for g in groups] == [("a", 5), ("a", 7), ("c", 2), (None, 9)]


def test_a_merge_shuffles_no_rows(spark, tmp_dir, monkeypatch):
    table, want = filled(spark, f"{tmp_dir}/clicks", days=2)
    plans, write = [], ClickFiles._write

    def seen(self, events):
        plans.append((events._jdf.queryExecution().executedPlan().toString(), events.rdd.getNumPartitions()))
        return write(self, events)

    monkeypatch.setattr(ClickFiles, "_write", seen)
    report = table.compact().collect()
    assert rows_of_spark(table.rows()) == want
    merged = sum(r.files_before > r.files_after for r in report)
    assert [parts for _, parts in plans] == [merged] and "Exchange" not in plans[0][0]
