"""Delivered text files: late, out of order, repeated, and across restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest

from clickpulse.streaming.landed_files import FileLoad, file_stream
from tests import brute
from tests.oracle import rows_of_spark

# Made-up lines for the test: good ones, odd ones and ones that cannot be loaded.
LINES = [
    '{"userID": "ann", "action": "view", "location": "Eastbrook"}',
    '{"userid": "bo", "url": "http://x/view/item?a b", "location": null}  \r',
    '{"userID": "a", "userid": "b"}',
    "not json",
    "",
    "[1]",
    '{"location": ""}',
    "{}",
]


def deliver(root: str, number: int, arrived: dt.datetime, name: str, lines: list[str]) -> None:
    stamp = arrived.strftime("%Y-%m-%d %H%%3A%M%%3A%S")
    folder = os.path.join(root, f"delivery={number}", f"arrived_at={stamp}", f"file_name={name.replace('/', '%2F')}")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w", newline="") as file:
        file.writelines(line + "\n" for line in lines)


@pytest.mark.parametrize("per_trigger", [1, 4, None])
def test_each_file_counts_once_from_its_first_delivery(spark, tmp_dir, per_trigger):
    draw = random.Random(per_trigger or 0)
    start = dt.datetime(2026, 8, 20)
    files = {f"{20 + i % 3}-08-2026_0{i}/part-000-0000{i}.json": draw.choices(LINES, k=draw.randrange(0, 9)) for i in range(6)}
    # The second delivery of a file differs, so that the wrong one would be seen.
    sent = [(name, lines, start + dt.timedelta(hours=i)) for i, (name, lines) in enumerate(files.items())]
    sent += [(name, [*lines, LINES[0]], at + dt.timedelta(days=1)) for name, lines, at in sent[:4]]
    sent = [(i, *s) for i, s in enumerate(sent)]
    draw.shuffle(sent)
    load = FileLoad(spark, f"{tmp_dir}/table")
    for wave in (sent[:5], sent[5:], []):
        for number, name, lines, at in wave:
            deliver(f"{tmp_dir}/in", number, at, name, lines)
        load.load(file_stream(spark, f"{tmp_dir}/in", per_trigger))
    first: dict[str, tuple] = {}
    for number, name, lines, at in sorted(sent, key=lambda s: (s[3], s[0])):
        if lines:
            first.setdefault(name, (at, lines))
    want, clicks, bad = Counter(), Counter(), Counter()
    for name, (at, lines) in first.items():
        reasons = [brute.classify(line) for line in lines]
        loaded = [brute.fields(pairs) for reason, pairs in reasons if reason is None]
        want[(name, name.split("/")[0], at, len(lines), len(loaded), len(lines) - len(loaded))] += 1
        clicks.update((name, *(f[c] for c in brute.COLUMNS)) for f in loaded)
        bad.update((name, reason, line) for (reason, _), line in zip(reasons, lines, strict=True) if reason)
    assert rows_of_spark(load.files()) == want
    assert rows_of_spark(load.clicks()) == clicks
    assert rows_of_spark(load.quarantine()) == bad


def test_a_batch_cut_short_is_written_again(spark, tmp_dir, monkeypatch):
    deliver(f"{tmp_dir}/in", 1, dt.datetime(2026, 8, 20, 3), "20-08-2026_02/part-000-00001.json", LINES)
    load = FileLoad(spark, f"{tmp_dir}/table")
    write = FileLoad._write

    def fails_at_the_ledger(self, epoch, rows, name, by):
        if name == "ledger":
            raise RuntimeError("lost")
        write(self, epoch, rows, name, by)

    with monkeypatch.context() as patch:
        patch.setattr(FileLoad, "_write", fails_at_the_ledger)
        with pytest.raises(Exception, match="lost"):
            load.load(file_stream(spark, f"{tmp_dir}/in"))
    assert load.clicks().count() == load.files().count() == 0
    load.load(file_stream(spark, f"{tmp_dir}/in"))
    assert load.clicks().count() + load.quarantine().count() == len(LINES) and load.files().count() == 1


def test_lines_are_written_in_one_pass(spark, tmp_dir, monkeypatch):
    deliver(f"{tmp_dir}/in", 1, dt.datetime(2026, 8, 20, 3), "20-08-2026_02/part-000-00001.json", LINES)
    plans, write = [], FileLoad._write

    def seen(self, epoch, rows, name, by):
        if name != "ledger":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(self, epoch, rows, name, by)

    monkeypatch.setattr(FileLoad, "_write", seen)
    load = FileLoad(spark, f"{tmp_dir}/table")
    load.load(file_stream(spark, f"{tmp_dir}/in"))
    assert load.clicks().count() + load.quarantine().count() == len(LINES)
    assert len(plans) == 1 and not any(step in plans[0] for step in ("Exchange", "InMemoryTableScan", "Join"))
