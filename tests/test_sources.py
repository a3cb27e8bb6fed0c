"""Sources and sinks as round trips through fresh folders."""

import datetime as dt
import json
import os
import tempfile

from cardwise import schemas
from cardwise.sources import feed, json_records
from cardwise.sources.warehouse import Warehouse
from rows import branch, branches_df


def test_json_lines_and_multiline_round_trip(spark, scratch):
    folder = tempfile.mkdtemp(prefix="json-", dir=scratch)
    rows = [branch(1), branch(2, zip_=None, phone="TBD")]
    branches_df(spark, rows).write.json(os.path.join(folder, "lines"))
    back = json_records.read_branches(spark, os.path.join(folder, "lines"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    doc = os.path.join(folder, "doc.json")
    with open(doc, "w") as fh:
        json.dump([{"BRANCH_CODE": 1, "BRANCH_CITY": "City 1", "BRANCH_ZIP": "1824"},
                   {"BRANCH_CODE": "not a number", "BRANCH_CITY": "City 2"}], fh, indent=2)
    multi = json_records.read_branches(spark, doc, multi_line=True).collect()
    assert [(r.BRANCH_CODE, r.BRANCH_CITY) for r in multi] == [(1, "City 1"), (None, "City 2")]


def test_warehouse_overwrite_and_append(spark, scratch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch), database="cardwise_test")
    wh.ensure_namespace()
    df = branches_df(spark, [branch(1), branch(2)])
    assert wh.overwrite(df, "branches").count() == 2
    assert wh.overwrite(df, "branches").count() == 2      # a rerun replaces
    wh.append(df, "branches")
    assert wh.read("branches").count() == 4               # append keeps repeats
    rebuilt = wh.overwrite(wh.read("branches").distinct(), "branches")  # reads what it replaces
    assert rebuilt.count() == 2


def test_fetch_on_executors_records_every_outcome(spark, scratch):
    folder = tempfile.mkdtemp(prefix="pages-", dir=scratch)
    page = os.path.join(folder, "page.json")
    with open(page, "w") as fh:
        fh.write('[{"Application_ID": "A1"}]')
    urls = spark.createDataFrame([("file://" + page,), ("file://" + os.path.join(folder, "missing.json"),),
                                  ("nosuch://feed/page.json",)], "url string")
    got = {r.url: r for r in feed.fetch_pages(urls).collect()}
    assert got["file://" + page].status == 200 and got["file://" + page].body.startswith("[")
    assert got["file://" + os.path.join(folder, "missing.json")].status == 404
    failed = got["nosuch://feed/page.json"]
    assert failed.status is None and failed.error


def test_feed_schema_matches_declared_loan_fields(spark):
    pages = spark.createDataFrame([("u", dt.datetime(2020, 1, 1), 200,
                                    '[{"Application_ID": "A", "Credit_History": 0, "Income": "low"}]')],
                                  schemas.FEED_PAGE)
    records, _ = feed.parse_feed(pages)
    r = records.first()
    assert records.schema["Credit_History"].dataType.typeName() == "integer"
    assert (r.Application_ID, r.Credit_History, r.Income, r.Gender) == ("A", 0, "low", None)


def test_clustered_write_caps_files_per_partition(spark, scratch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="files-", dir=scratch), database="cardwise_files_test")
    df = spark.range(0, 2000).selectExpr("id", "id % 3 AS part").repartition(16)
    stored = wh.overwrite(df, "t", partition_by=["part"], files_per_partition=2)
    assert stored.count() == 2000
    for p in range(3):
        files = [f for f in os.listdir(os.path.join(wh.folders("t")[0], f"part={p}")) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 2


def test_catalog_entry_follows_a_moved_warehouse(spark, scratch):
    first = Warehouse(spark, tempfile.mkdtemp(prefix="wh1-", dir=scratch), database="cardwise_move_test")
    first.ensure_namespace()
    first.overwrite(branches_df(spark, [branch(1)]), "branches")
    second = Warehouse(spark, tempfile.mkdtemp(prefix="wh2-", dir=scratch), database="cardwise_move_test")
    second.overwrite(branches_df(spark, [branch(1), branch(2)]), "branches")
    assert spark.table("cardwise_move_test.branches").count() == 2
    assert first.read("branches").count() == 1
