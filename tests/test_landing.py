"""Header reports over a table of landed files (made up for the test)."""

from __future__ import annotations

import datetime as dt

from cargolake.operators.landing import infer_source_schema, malformed_lines, schema_change_log, widen_schema

D = dt.datetime


def _landing(spark):
    rows = [
        ("/l/s/1.csv", "shipments", D(2026, 1, 1), "a,b,c\n1,2,3\n"),
        ("/l/s/2.csv", "shipments", D(2026, 1, 2), "b,a,c,d\r\n1,2,3,4\r\n5,6\r\n"),
        ("/l/s/3.csv", "shipments", D(2026, 1, 3), 'a,"c",d\n"x,y",2,3\n7,8,9,10\n\n'),
        ("/l/k/1.csv", "customers", D(2026, 1, 1), "id,name\n"),
    ]
    return spark.createDataFrame(rows, "path string, source string, modified timestamp, content string")


def test_infer_source_schema(spark):
    got = {
        (r["source"], r["column_name"]): (r["position"], r["files_with_column"])
        for r in infer_source_schema(_landing(spark)).collect()
    }
    assert got == {
        ("shipments", "a"): (1, 3),
        ("shipments", "b"): (2, 2),
        ("shipments", "c"): (3, 3),
        ("shipments", "d"): (4, 2),
        ("customers", "id"): (1, 1),
        ("customers", "name"): (2, 1),
    }


def test_widen_schema_keeps_known_positions(spark):
    landing = _landing(spark)
    first = infer_source_schema(landing.filter("path != '/l/s/3.csv' and path != '/l/s/2.csv'"))
    widened = widen_schema(first, infer_source_schema(landing))
    got = {(r["source"], r["column_name"]): r["position"] for r in widened.collect()}
    assert got[("shipments", "a")] == 1 and got[("shipments", "c")] == 3
    assert {got[("shipments", "b")], got[("shipments", "d")]} == {2, 4}


def test_schema_change_log(spark):
    got = {r["path"]: (r["added_columns"], r["missing_columns"], r["reordered"]) for r in schema_change_log(_landing(spark)).collect()}
    assert got == {
        "/l/s/1.csv": (["a", "b", "c"], [], False),
        "/l/s/2.csv": (["d"], [], True),
        "/l/s/3.csv": ([], ["b"], False),
        "/l/k/1.csv": (["id", "name"], [], False),
    }


def test_malformed_lines(spark):
    got = sorted(tuple(r) for r in malformed_lines(_landing(spark)).collect())
    assert got == [
        ("/l/s/2.csv", "shipments", 3, 4, 2, "5,6"),
        ("/l/s/3.csv", "shipments", 3, 3, 4, "7,8,9,10"),
    ]
