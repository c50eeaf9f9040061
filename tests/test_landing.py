"""Loading landed lines, quarantine, strict and tolerant scans."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.functions.landing import REASONS
from clickpulse.sources import landing
from clickpulse.sources.tables import scratch_dir, scratch_table
from tests import brute
from tests.oracle import rows_of_spark

FOLDERS = ["sf0.01", "odd"]


def _lines(data_root, folder):
    import duckdb

    path = os.path.join(data_root, folder, "landing_lines.parquet")
    return duckdb.sql(f"SELECT line_id, batch, line FROM read_parquet('{path}')").fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_matches_python_rules(spark, data_root, folder):
    got = rows_of_spark(jobs.load_click_table(spark, os.path.join(data_root, folder)))
    want = brute.loaded_rows(_lines(data_root, folder))
    # an empty-string location reads back from its partition folder as null
    want = Counter({(*k[:7], None if k[7] == "" else k[7]): v for k, v in want.items()})
    merged = Counter()
    for k, v in want.items():
        merged[k] += v
    assert got == merged


@pytest.mark.parametrize("folder", FOLDERS)
def test_bucketed_load_has_same_rows(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert rows_of_spark(jobs.load_click_table_bucketed(spark, d)) == rows_of_spark(
        jobs.load_click_table(spark, d)
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_python_rules(spark, data_root, folder):
    got = rows_of_spark(jobs.quarantine_bad_lines(spark, os.path.join(data_root, folder)))
    assert got == brute.quarantine(_lines(data_root, folder))
    assert {row[2] for row in got} <= set(REASONS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_tolerant_scan_matches_python_rules(spark, data_root, folder):
    got = rows_of_spark(jobs.tolerant_field_scan(spark, os.path.join(data_root, folder)))
    assert got == brute.exact_string_field(_lines(data_root, folder), "location")


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_location_traffic(spark, data_root, folder):
    got = rows_of_spark(jobs.raw_location_traffic(spark, os.path.join(data_root, folder)))
    want = Counter()
    for (_, value), n in brute.exact_string_field(_lines(data_root, folder), "location").items():
        want[value] += n
    assert got == Counter({(k, v): 1 for k, v in want.items()})


@pytest.mark.parametrize("folder", FOLDERS)
def test_batch_quality_report(spark, data_root, folder):
    got = rows_of_spark(jobs.batch_quality_report(spark, os.path.join(data_root, folder)))
    assert got == brute.batch_quality(_lines(data_root, folder))


def test_strict_read_fails_on_malformed_lines(spark, data_root):
    with pytest.raises(ValueError, match="malformed landed line"):
        jobs.read_landing_strict(spark, os.path.join(data_root, "sf0.01")).take(5)


@pytest.mark.parametrize("line", ['{"a":1}],[{"b":2}', "['a']", '{"a":1} {"b":2}', '{"a":1},"y":{"b":2}'])
def test_line_that_only_wrapped_is_json_is_malformed(spark, line):
    # made-up malformed lines for the test
    lines = spark.createDataFrame([(1, "b", line)], landing.LANDING_SCHEMA)
    assert [r.reason for r in landing.bad_lines(lines).collect()] == ["not_json"]
    assert landing.tolerant_field_scan(lines, "a").count() == 0


def test_strict_read_of_clean_lines(spark):
    # made-up landed lines for the test
    rows = [
        (1, "b", '{"userID":"u1","location":"North","action":"view","url":"h/view/item?A"}'),
        (2, "b", "   "),
        (3, "b", ' {"UserId":"u2","LOCATION":7,"extra":1,"logDate":null} \r'),
    ]
    lines = spark.createDataFrame(rows, landing.LANDING_SCHEMA)
    got = [tuple(r) for r in landing.read_landing_strict(lines).collect()]
    assert sorted(got, key=str) == sorted(
        [
            ("u1", None, "view", "h/view/item?A", None, None, None, "North"),
            ("u2", None, None, None, None, None, None, "7"),
        ],
        key=str,
    )


def test_quarantine_reasons_on_made_up_lines(spark):
    # made-up malformed lines for the test
    rows = [
        (1, "b", ""),
        (2, "b", "\t \r"),
        (3, "b", "not json"),
        (4, "b", '{"a":"x"'),
        (5, "b", "null"),
        (6, "b", "[1,2,3]"),
        (7, "b", '{"userID":"u","userid":"v"}'),
        (8, "b", '{"a":1,"a":2}'),
        (9, "b", "{}"),
        (10, "b", '{"a":"x"} trailing'),
        (11, "b", '{"Location":"North"}  \r'),
        (12, "b", '{"a":1}}'),
        (13, "b", '{"a":1},{"b":2}'),
        (14, "b", '{"a":1} {"b":2}'),
        (15, "b", ' {"a":{"b":[1,{}]}} '),
        (16, "b", "{'a':'x'}"),
        (17, "b", '{"a":"tab\there"}'),
        (18, "b", '"just text"'),
    ]
    lines = spark.createDataFrame(rows, landing.LANDING_SCHEMA)
    got = {r.line_id: r.reason for r in landing.bad_lines(lines).collect()}
    assert got == {
        1: "blank",
        2: "blank",
        3: "not_json",
        4: "not_json",
        5: "not_object",
        6: "not_object",
        7: "duplicate_key",
        8: "duplicate_key",
        10: "not_json",
        12: "not_json",
        13: "not_json",
        14: "not_json",
        16: "not_json",
        17: "not_json",
        18: "not_object",
    }


def test_reload_leaves_no_stale_location(spark):
    # made-up landed lines for the test
    first = [
        (1, "b", '{"userID":"u1","location":"North","action":"view"}'),
        (2, "b", '{"userID":"u2","location":"South","action":"view"}'),
    ]
    second = [(3, "c", '{"userID":"u3","location":"North","action":"view"}')]
    table, path = scratch_table("fact"), scratch_dir(spark, "fact")
    qt, qp = scratch_table("q"), scratch_dir(spark, "q")
    landing.load_click_table(spark.createDataFrame(first, landing.LANDING_SCHEMA), table, path, qt, qp)
    out = landing.load_click_table(
        spark.createDataFrame(second, landing.LANDING_SCHEMA), table, path, qt, qp
    )
    assert [(r.userid, r.location) for r in out.collect()] == [("u3", "North")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_batch_round_trip(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    back = jobs.write_landing_batch(spark, d)
    assert {r.batch for r in back.select("batch").distinct().collect()} == {"02-09-2026_00"}
    assert rows_of_spark(back.drop("batch")) == rows_of_spark(jobs.click_log(spark, d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_partitioned_json_round_trip(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = jobs.click_log(spark, d).where(F.col("location").isNotNull() & (F.col("location") != ""))
    assert rows_of_spark(jobs.partitioned_json_scan(spark, d)) == rows_of_spark(want)


def test_partitioned_json_with_declared_schema(spark, data_root):
    from clickpulse.sources import files

    d = os.path.join(data_root, "odd")
    events = jobs.click_log(spark, d).where(F.col("location").isNotNull() & (F.col("location") != ""))
    root = scratch_dir(spark, "json_tree")
    files.write_partitioned_json(events, root)
    schema = ", ".join(f"{c} string" for c in brute.COLUMNS)
    back = files.read_partitioned_json(spark, root, schema).select(*brute.COLUMNS)
    assert rows_of_spark(back) == rows_of_spark(events)


def test_registered_views_answer_sql(spark, data_root):
    from clickpulse.sources.tables import register_views

    d = os.path.join(data_root, "odd")
    names = register_views(jobs.click_log(spark, d), prefix="case_")
    assert names == ["case_clickstream", "case_item_action_counts", "case_user_action_counts"]
    total = spark.sql("SELECT sum(`count`) FROM case_user_action_counts").first()[0]
    cart = spark.sql(
        "SELECT count(*) FROM case_clickstream WHERE action IN ('view','addtocart','removefromcart','purchase')"
    ).first()[0]
    assert total == cart


def test_tolerant_scan_on_made_up_lines(spark):
    # made-up landed lines for the test
    rows = [
        (1, "b", '{"location":"North"}'),
        (2, "b", '{"location":"North"'),
        (3, "b", "not json"),
        (4, "b", '{"userID":"u1"}'),
        (5, "b", '{"location":null}'),
        (6, "b", '{"location":7}'),
        (7, "b", '{"location":""}'),
        (8, "b", ""),
        (9, "b", '{"Location":"North"}'),
        (10, "b", '{"location":"A&B"}'),
        (11, "b", '{"location":"North"} trailing'),
        (12, "b", '{"location":["x"]}'),
        (13, "b", '{"location":"Caf\\u00e9"} \r'),
    ]
    lines = spark.createDataFrame(rows, landing.LANDING_SCHEMA)
    got = sorted((r.line_id, r.value) for r in landing.tolerant_field_scan(lines).collect())
    assert got == [(1, "North"), (7, ""), (10, "A&B"), (13, "Café")]


def test_numbers_and_nested_values_keep_their_text(spark):
    # Made-up values, with signs inside strings that look like structure.
    texts = ["1.10", "1e3", "-0", "-0.50E+2", "12345678901234567890123", "true", "5", '{ "a" : [ 1.0, "}\\"]" ] }', "[ ]", "[" * 30 + " 2.0 " + "]" * 30]
    strings = ["1.10", '": 1.5', "a\\b", "null", "", "7:00.5"]
    line = '{{"Action" : {} ,"url":{},"location":null, "userID": "é \\u0041"}}'
    lines = [(i, "b", line.format(text, json.dumps(strings[i % len(strings)]))) for i, text in enumerate(texts)]
    got = landing.loadable_events(spark.createDataFrame(lines, landing.LANDING_SCHEMA), keep=("line_id",)).collect()
    assert {r.line_id: (r.action, r.url, r.location, r.userid) for r in got} == {
        i: (text, strings[i % len(strings)], None, "é A") for i, text in enumerate(texts)
    }


def test_very_long_values_are_read(spark):
    text = "[" + ", ".join(['"x\\n y"', "1.50"] * 100_000) + "]"
    frame = spark.createDataFrame([(1, "b", f'{{"url": {text}}}')], landing.LANDING_SCHEMA)
    assert landing.loadable_events(frame).first().url == text


def test_partitioned_json_is_compressed(spark, tmp_dir, monkeypatch):
    from clickpulse.sources import files

    monkeypatch.setattr(files, "EVENTS_PER_FILE", 40)
    events = spark.range(100).select(*[F.lit("Eastbrook" if c == "location" else "x").alias(c) for c in brute.COLUMNS])
    files.write_partitioned_json(events, f"{tmp_dir}/tree")
    parts = [f for f in os.listdir(f"{tmp_dir}/tree/location=Eastbrook") if f.startswith("part-")]
    assert len(parts) >= 3 and all(f.endswith(".json.gz") for f in parts)
    assert rows_of_spark(files.read_partitioned_json(spark, f"{tmp_dir}/tree")) == rows_of_spark(events)
