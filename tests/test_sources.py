"""Connectors: JSON files, JDBC appends, HTTP fetching and snapshot tables."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from cardmart.schemas import BRANCH_RAW
from cardmart.sources.http import fetch_payloads
from cardmart.sources.json_files import read_json
from cardmart.sources.snapshots import complete_versions, read_snapshot, write_snapshot


def write_json_array(path, records, indent=2):
    with open(path, "w") as fh:
        json.dump(records, fh, indent=indent)


def test_read_json_declared_schema_keeps_unnamed_fields(spark, tmp_path):
    # Made-up branch records for the test.
    write_json_array(tmp_path / "a.json", [{"BRANCH_CODE": 1, "BRANCH_ZIP": 2155, "REGION": "east"},
                                           {"BRANCH_CODE": 2, "BRANCH_PHONE": "5551000001"}])
    write_json_array(tmp_path / "b.json", [{"BRANCH_CODE": 3, "BRANCH_ZIP": None}])
    df = read_json(spark, str(tmp_path), BRANCH_RAW)
    assert df.columns[:len(BRANCH_RAW.fields)] == BRANCH_RAW.fieldNames()
    assert "REGION" in df.columns
    rows = {r["BRANCH_CODE"]: r for r in df.collect()}
    assert rows[1]["BRANCH_ZIP"] == 2155 and rows[1]["REGION"] == "east" and rows[3]["BRANCH_ZIP"] is None


def test_read_json_fails_on_truncated_file(spark, tmp_path):
    write_json_array(tmp_path / "a.json", [{"BRANCH_CODE": 1}])
    (tmp_path / "b.json").write_text('[{"BRANCH_CODE": 2, "BRANCH_ZIP": 1')
    with pytest.raises(Exception):
        read_json(spark, str(tmp_path), BRANCH_RAW, keep_extra=False).collect()


def test_fetch_records_status_body_and_errors(spark, tmp_path):
    page = tmp_path / "page1.json"
    page.write_text('[{"APPLICATION_ID": "A1"}]')
    urls = spark.createDataFrame([(page.as_uri(),), ((tmp_path / "missing.json").as_uri(),)], "URL string")
    rows = {r["URL"]: r for r in fetch_payloads(urls, retries=1, backoff=0.0).collect()}
    good = rows[page.as_uri()]
    assert good["HTTP_STATUS"] == 200 and good["BODY"].startswith("[") and good["ERROR"] is None
    bad = rows[(tmp_path / "missing.json").as_uri()]
    assert bad["HTTP_STATUS"] is None and bad["ERROR"]


def test_fetch_retries_server_errors_then_stops(spark):
    calls = {"n": 0}

    def flaky(url, timeout):
        # Made-up responses: a server error, then the page.
        calls["n"] += 1
        return (503, "<html>busy</html>") if url.endswith("busy") else (200, "[]")

    urls = spark.createDataFrame([("https://feed.test/busy",), ("https://feed.test/ok",)], "URL string")
    rows = {r["URL"]: r for r in fetch_payloads(urls, retries=2, backoff=0.0, fetch=flaky).collect()}
    assert rows["https://feed.test/busy"]["HTTP_STATUS"] == 503
    assert rows["https://feed.test/ok"]["BODY"] == "[]"


def test_snapshots_are_versioned_and_only_committed_versions_read(spark, tmp_path):
    root = str(tmp_path / "table")
    write_snapshot(spark.createDataFrame([(1,)], "x int"), root)
    write_snapshot(spark.createDataFrame([(2,), (3,)], "x int"), root)
    os.makedirs(os.path.join(root, "v=99999999999999999999-partial"))
    assert len(complete_versions(spark, root)) == 2
    assert sorted(r[0] for r in read_snapshot(spark, root).collect()) == [2, 3]


def test_parse_payloads_with_and_without_schema(spark, tmp_path):
    from pyspark.sql import types as T

    from cardmart.sources.http import archive_payloads
    from cardmart.sources.json_files import parse_json_payloads
    # Made-up response bodies, one indented over several lines.
    payloads = spark.createDataFrame([("u1", '[\n {"id": 1, "note": "say \\"hi\\""},\n {"id": 2}\n]'),
                                      ("u2", '[{"id": 3, "extra": true}]')], "URL string, BODY string")
    path = str(tmp_path / "archive")
    archive_payloads(payloads, path)
    replay = spark.read.parquet(path)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    typed = sorted((r["id"], r["note"]) for r in parse_json_payloads(replay, schema).collect())
    assert typed == [(1, 'say "hi"'), (2, None), (3, None)]
    inferred = parse_json_payloads(replay)
    assert set(inferred.columns) == {"id", "note", "extra"} and inferred.count() == 3
    bad = spark.createDataFrame([("u3", "<html>busy</html>")], "URL string, BODY string")
    with pytest.raises(Exception):
        parse_json_payloads(bad, schema).collect()


def test_load_keeps_unnamed_columns(spark, tmp_path):
    from cardmart.plans import jobs
    # Made-up branch delivery with a column the mapping does not name.
    df = spark.createDataFrame([(1, "Main", None, "Town", "NY", None, "5551234567", "2019-01-01 00:00:00", "north")],
                               "BRANCH_CODE bigint, BRANCH_NAME string, BRANCH_STREET string, BRANCH_CITY string, BRANCH_STATE string, BRANCH_ZIP bigint, BRANCH_PHONE string, "
                               "LAST_UPDATED string, REGION string")
    df.write.parquet(str(tmp_path / "branch_office.parquet"))
    out = jobs.load_branches(spark, str(tmp_path))
    row = out.first()
    assert out.columns[-1] == "REGION" and row["REGION"] == "north"
    assert row["BRANCH_ZIP"] == "99999" and row["BRANCH_PHONE"] == "(555)123-4567" and row["BRANCH_STREET"] is None


def test_a_missing_declared_column_is_an_error(spark, tmp_path):
    from cardmart.plans import jobs
    spark.range(1).withColumnRenamed("id", "BRANCH_CODE").write.parquet(str(tmp_path / "branch_office.parquet"))
    with pytest.raises(ValueError, match="BRANCH_NAME"):
        jobs.load_branches(spark, str(tmp_path))


@pytest.mark.parametrize("text", ['[{"BRANCH_CODE": 1}]<html>', '[{"BRANCH_CODE": 1}][{"BRANCH_CODE": 2}]', '{"BRANCH_CODE": 1}', '[{"BRANCH_CODE": 1}, null]', "[1]", ""])
def test_anything_but_one_array_of_objects_is_an_error(spark, tmp_path, text):
    from cardmart.sources.json_files import parse_json_payloads
    write_json_array(tmp_path / "a.json", [{"BRANCH_CODE": 5}])
    (tmp_path / "b.json").write_text(text)
    with pytest.raises(ValueError, match="b.json" if text else "without content"):
        read_json(spark, str(tmp_path), BRANCH_RAW)
    for schema in (BRANCH_RAW, None):
        with pytest.raises(Exception, match="array of objects"):
            parse_json_payloads(spark.createDataFrame([(text,)], "BODY string"), schema).collect()


def test_a_text_that_looks_like_an_object_is_an_error(spark, tmp_path):
    (tmp_path / "a.json").write_text(r'["{\"BRANCH_CODE\": 1}x"]')
    with pytest.raises(Exception):
        read_json(spark, str(tmp_path), BRANCH_RAW, keep_extra=False).collect()
