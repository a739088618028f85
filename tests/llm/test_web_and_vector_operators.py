"""URL filtering, revisits and nearest neighbours on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from cargolake.llm.revisits import resolve_revisits
from cargolake.llm.url_filter import judge_urls
from cargolake.llm.vantage_trees import nearest
from pyspark.sql import functions as F


def test_nearest_is_exact_at_factor_one(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 8)).round(3)
    vectors[200:260] = vectors[5]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 50 == 0, 5, factor=1.0, shard_vectors=100, block_queries=3).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    for q in range(0, 300, 50):
        cosine = (unit @ unit[q]).round(12)
        expected = sorted((i for i in range(300) if i != q), key=lambda i: (-cosine[i], i))[:5]
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["vec_id"] for r in mine] == expected
    assert len(got) == 30


def test_rules_come_before_the_list_and_the_list_has_no_false_hits(spark):
    listed = [(f"http://bad{i}.net/page",) for i in range(500)] + [(None,)]
    pages = [(i, f"https://www.bad{i}.net/page/?utm_source=x#top") for i in range(0, 1000, 100)]
    pages += [(-1, None), (-2, "nonsense"), (-3, "http://A.Example.org/es/1"), (-4, "http://bad1.org/page")]
    rules = (("allow", "org/"), ("block", "example.org/es/"))
    got = judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(listed, "url string"), rules
    ).collect()
    verdicts = {r["page_id"]: (r["rule"], r["verdict"]) for r in got}
    assert len(got) == len(pages)
    assert all(verdicts[i] == (None, "block" if i < 500 else "allow") for i in range(0, 1000, 100))
    assert verdicts[-1] == verdicts[-2] == (None, "allow")
    assert verdicts[-3] == ("example.org/es/", "block") and verdicts[-4] == ("org/", "allow")


def test_parameters_that_name_content_tell_pages_apart(spark):
    pages = [(1, "http://x.org/f?ref=v1"), (2, "http://x.org/f?ref=v2"), (3, "http://x.org/f?utm_source=a&ref=v1#top")]
    listed = spark.createDataFrame([("http://x.org/f?ref=v1",)], "url string")
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), listed, ()).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "allow", 3: "block"}


def test_revisits_of_one_hot_url_find_the_latest_earlier_response(spark):
    def capture(n, minute, kind, tag, url="http://a.org/x"):
        headers = [("ETag", tag), ("Date", str(minute)), ("Server", kind)]
        return n, url, dt.datetime(2024, 1, 1, 0, 0) + dt.timedelta(minutes=minute), kind, 200, headers, None

    rows = [capture(i, i, "response" if i % 50 == 0 else "revisit", f'"{i // 50}"') for i in range(400)]
    rows += [capture(1000, 5, "revisit", '"0"', "http://b.org/"), capture(1001, 60, "revisit", 'W/"7"')]
    schema = (
        "record_id long, url string, captured_at timestamp, kind string, status int,"
        " headers array<struct<name:string,value:string>>, payload_digest string"
    )
    got = {r["record_id"]: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 394
    for i in range(400):
        if i % 50:
            assert (got[i]["outcome"], got[i]["response_id"]) == ("resolved", i // 50 * 50)
    headers = dict(map(tuple, got[73]["headers"]))
    assert headers == {"Server": "response", "ETag": '"1"', "Date": "73"}
    assert got[1000]["outcome"] == "missing" and got[1001]["outcome"] == "changed"


def test_nearest_across_shards_and_lengths(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 16))
    vectors = centres[random.integers(0, 12, 1500)] + random.normal(size=(1500, 16)) / 4
    vectors[400:900] = vectors[3]  # one vector holds a third of all rows
    short = random.normal(size=(9, 4))  # fewer than are asked for, and too few for a pivot of their own
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000 + i, v.tolist()) for i, v in enumerate(short)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    def found(factor: float) -> dict[int, list[int]]:
        got = nearest(table, F.col("vec_id") % 50 == 0, 10, factor, shard_vectors=100, block_queries=7).collect()
        ids: dict[int, list[int]] = {}
        for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
            ids.setdefault(r["query_id"], []).append(r["vec_id"])
        return ids

    expected = {}
    for first, group in ((0, vectors), (10_000, short)):
        unit = group / np.linalg.norm(group, axis=1)[:, None]
        for q in range(0, len(group), 50):
            cosine = (unit @ unit[q]).round(12)
            others = sorted((i for i in range(len(group)) if i != q), key=lambda i: (-cosine[i], i))
            expected[first + q] = [first + i for i in others[:10]]
    assert found(1.0) == expected
    relaxed = found(5.0)
    assert sum(len(set(relaxed[q]) & set(expected[q])) for q in expected) >= 0.9 * sum(map(len, expected.values()))
