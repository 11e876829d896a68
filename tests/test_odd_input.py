"""Single odd lines, ratings and tables that must not change or stop a whole job."""

from __future__ import annotations

import json

import pytest

from ratewise.functions import ratings as R
from ratewise.functions.literals import literal_json
from ratewise.operators import breakdowns, lookups
from ratewise.plans import jobs
from ratewise.sources import reviews as reviews_src

# Made-up dump lines, most of them damaged on purpose.
LINES = [
    '{"asin":"a","overall":5}', '  {"asin":"a","overall":5.0}  ', '{"asin":"a"} trailing',
    '{"asin":"a"}{"asin":"b"}', "{'asin':'a','overall':5}", '{"asin":"a","summary":"x\ty"}',
    '{"asin":"a","overall":4,"overall":5}', '{"asin":"a"', "", "null", "[1]", "5", "{}",
    '{"helpful":["3",4],"overall":"5"}', '{"helpful":[1.7,2]}', '{"helpful":[1,2]}', '{"helpful":[]}',
]


def _is_object(line: str) -> bool:
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(i, "f", line) for i, line in enumerate(LINES)],
                                 "line_id long, source_file string, line string")


def test_readers_agree_on_what_is_one_object(lines):
    good = [i for i, line in enumerate(LINES) if _is_object(line)]
    rows = {r.line_id: r for r in reviews_src.read_reviews(lines).collect()}
    assert sorted(rows) == good
    assert reviews_src.rating_counts_from_json(lines).agg({"n": "sum"}).first()[0] == len(good)
    assert [r.line_id for r in reviews_src.slice_reviews(lines).orderBy("line_id").collect()] == good
    assert [rows[i].helpful for i in (13, 14, 15, 16)] == [None, None, [1, 2], []]
    assert rows[13].overall is None


def test_ratings_out_of_range_have_no_star(spark):
    rows = spark.createDataFrame([(x,) for x in (1e10, -1e10, float("nan"), 0.9, 1.0, 5.9, 6.0, None)],
                                 "overall double")
    assert [r[0] for r in rows.select(R.star("overall")).collect()] == [None] * 4 + [1, 5, None, None]


def test_escaped_surrogate_pair_becomes_one_character(spark):
    lines = spark.createDataFrame([("{'title': '\\ud83d\\ude00'}",), ("{'title': 'ok'}",)], "line string")
    titles = lines.select(literal_json("line").alias("j")).selectExpr("get_json_object(j, '$.title') AS t")
    assert [r.t for r in titles.collect()] == ["\U0001F600", "ok"]


def test_catalog_rows_with_other_paths_count_apart(spark):
    catalog = spark.createDataFrame([("p", [["A"], ["B"]]), ("p", [["A"], ["C"]]), ("p", [["A"], ["C"]])],
                                    "asin string, categories array<array<string>>")
    scores = spark.createDataFrame([("p", 4.0, 3.0, 9)],
                                   "asin string, avg_rating double, weighted_rating double, n_reviews long")
    assert breakdowns.category_shift(catalog, scores).first().n_products == 2


def test_requests_meet_the_table_of_their_route(spark):
    requests = spark.createDataFrame(
        [(1, "search", " p ", None), (2, "product", "q", None), (3, "reviewer", None, "r"),
         (4, "review", "p", "r"), (5, "review", None, "r"), (6, "other", "p", "r"), (7, None, None, None)],
        "request_id long, route string, asin string, reviewer_id string")
    products = spark.createDataFrame([("p",)], "asin string")
    reviewers = spark.createDataFrame([("r",)], "reviewer_id string")
    serving = spark.createDataFrame([("r", "p")], "reviewer_id string, asin string")
    found = lookups.resolve_lookup_requests(requests, products, reviewers, serving).collect()
    assert {r.request_id: r.found for r in found} == {1: True, 2: False, 3: True, 4: True,
                                                      5: False, 6: False, 7: False}


def test_streams_read_tables_of_several_files(spark, sf_small, tmp_path):
    spark.read.parquet(f"{sf_small}/raw_reviews.parquet").repartition(3).write.parquet(
        str(tmp_path / "raw_reviews.parquet"))
    counts = {tuple(r) for r in jobs.stream_rating_counts(spark, str(tmp_path)).collect()}
    assert counts == {tuple(r) for r in jobs.rating_counts(spark, sf_small).select("overall", "n").collect()}
