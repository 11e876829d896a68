"""Dump readers and writers checked against plain-Python parsers and round trips."""

from __future__ import annotations

import ast
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ratewise.operators import breakdowns, scoring
from ratewise.sources import catalog as C
from ratewise.sources import reviews as R
from ratewise.sources import tuple_text as T
from ratewise.sources.tables import read_table
from tests.conftest import assert_same_rows


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def py_review(line):
    """Brute-force reading of one dump line: None, or the nine typed values."""
    try:
        obj = json.loads(line.strip())
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def s(k):
        return obj.get(k) if isinstance(obj.get(k), str) else None

    overall = obj.get("overall")
    overall = float(overall) if (_is_int(overall) or isinstance(overall, float)) else None
    helpful = obj.get("helpful")
    helpful = [x if _is_int(x) else None for x in helpful] if isinstance(helpful, list) else None
    t = obj.get("unixReviewTime")
    return (s("reviewerID"), s("asin"), s("reviewerName"), helpful, s("reviewText"), overall,
            s("summary"), t if _is_int(t) else None, s("reviewTime"))


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_read_reviews_matches_python(request, spark, which):
    lines = read_table(spark, request.getfixturevalue(which), "review_lines")
    expected = []
    for r in lines.collect():
        parsed = py_review(r.line)
        if parsed is not None:
            expected.append((r.line_id, *parsed))
    cols = ["line_id", *R.REVIEW_COLUMNS]
    got = R.read_reviews(lines)
    import pandas as pd
    assert_same_rows(got, pd.DataFrame(expected, columns=cols), cols, rel=1e-6)


def test_lines_that_hold_more_than_an_object(spark):
    """Made-up lines that would end an object around them, or only look like one."""
    lines = ['{"asin":"A"}', ' {"asin":"A"}\t', '{"asin":"A"},"x":1', '{"asin":"A"},"eol":1} junk',
             '{"asin":"A"},"mark":1} junk', '{"asin":"A"} x', '{"asin":"A"', "", "null", "[1]", "{}",
             '{"asin":"A"},"doc":{"asin":"B"}', "{'asin':'A'}", '{"asin":"A","asin":"B"}', "5", '"x"',
             '{"asin":"A"}{"asin":"B"}', '{"asin":"A"},', '{"a\\u0041":"\\ud83d\\ude00","asin":"é"}']
    frame = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    right = {i for i, line in enumerate(lines) if py_review(line) is not None}
    assert {r.line_id for r in R.read_reviews(frame).collect()} == right
    assert {r.line_id for r in R.slice_reviews(frame).collect()} == right
    counted = R.rating_counts_from_json(frame)
    assert sum(r.n for r in counted.collect()) == len(right)
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_ingest_splits_votes_and_quarantines(spark, sf_odd, scratch):
    lines = read_table(spark, sf_odd, "review_lines")
    typed, bad = R.ingest_review_lines(lines)
    n_ok = sum(1 for r in lines.collect() if py_review(r.line) is not None)
    assert typed.count() == n_ok
    assert typed.count() + bad.count() == lines.count()
    assert set(typed.columns) == {"line_id", *R.SPLIT_COLUMNS}


def test_split_helpful_votes(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, [3]), (4, [1, 2, 9])],
                               "k int, helpful array<int>")
    got = {r.k: (r.helpful_yes, r.helpful_total) for r in R.split_helpful_votes(df).collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (3, None), 4: (1, 2)}


def test_wrong_json_types_null_one_field(spark):
    # Made-up dump lines for the test.
    rows = [(1, "x", '{"asin": "a", "overall": "5.0", "reviewerID": 7}'),
            (2, "x", '   {"asin": "b", "overall": 5, "helpful": [1]}  '),
            (3, "x", '{"asin": "c", "overall": 4.0'),
            (4, "x", ""),
            (5, "x", "[1, 2]"),
            (6, "x", '{"asin": "caf\\u00e9", "verified": true, "unixReviewTime": 1400000000}')]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line string")
    got = {r.line_id: r for r in R.read_reviews(df).collect()}
    assert set(got) == {1, 2, 6}
    assert got[1].overall is None and got[1].asin == "a" and got[1].reviewer_id is None
    assert got[2].overall == 5.0 and got[2].helpful == [1]
    assert got[6].asin == "café" and got[6].unix_review_time == 1400000000
    counts = {r.overall: r.n for r in R.rating_counts_from_json(df).collect()}
    assert counts == {None: 2, 5.0: 1}


def test_rating_counts_from_json_matches_python(spark, sf_odd):
    lines = read_table(spark, sf_odd, "review_lines")
    expected = {}
    for r in lines.collect():
        p = py_review(r.line)
        if p is not None:
            expected[p[5]] = expected.get(p[5], 0) + 1
    got = {r.overall: r.n for r in R.rating_counts_from_json(lines).collect()}
    assert got == expected


def test_slice_is_first_readable_lines(spark, sf_odd, scratch):
    lines = read_table(spark, sf_odd, "review_lines")
    readable = sorted(r.line_id for r in lines.collect() if py_review(r.line) is not None)
    got = R.slice_reviews(lines, n=7).collect()
    assert sorted(r.line_id for r in got) == readable[:7]
    by_id = {r.line_id: r.line for r in lines.collect()}
    for r in got:
        assert json.loads(r.json) == json.loads(by_id[r.line_id].strip())
    path = os.path.join(scratch, "slice")
    R.write_slice(R.slice_reviews(lines, n=7), path)
    files = glob.glob(os.path.join(path, "part-*"))
    assert len(files) == 1
    assert [json.loads(x)["asin"] if "asin" in json.loads(x) else None
            for x in open(files[0], encoding="utf-8").read().splitlines()] == \
        [json.loads(by_id[i].strip()).get("asin") for i in readable[:7]]


def test_segments_hold_every_row(spark, sf_odd, scratch):
    reviews = read_table(spark, sf_odd, "raw_reviews")
    path = os.path.join(scratch, "segments")
    R.segment_reviews(reviews, path, rows_per_file=700)
    for f in glob.glob(os.path.join(path, "part-*")):
        with open(f, encoding="utf-8") as fh:
            assert sum(1 for _ in fh) <= 700
    back = R.read_review_dump(spark, path)
    assert_same_rows(back, reviews, R.REVIEW_COLUMNS, rel=1e-6)


def py_catalog(line):
    try:
        obj = ast.literal_eval(line.strip())
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_literal_records_match_python(request, spark, which):
    lines = read_table(spark, request.getfixturevalue(which), "catalog_lines")
    got = {r.line_id: r for r in C.read_literal_records(lines).collect()}
    for r in lines.collect():
        obj = py_catalog(r.line)
        row = got[r.line_id]
        if obj is None:
            assert row.corrupt_record == r.line and row.asin is None
            continue
        assert row.corrupt_record is None
        assert row.asin == obj.get("asin") and row.title == obj.get("title")
        assert row.brand == obj.get("brand")
        price = obj.get("price")
        assert (row.price is None and price is None) or row.price == pytest.approx(price)
        assert row.categories == obj.get("categories")
        assert (row.sales_rank or None) == (obj.get("salesRank") or None)


def test_literal_edge_cases(spark):
    # Made-up dump lines for the test.
    rows = [(1, "m", "{'asin': 'a', 'title': 'caf\\xe9', 'brand': u'x', 'price': None}"),
            (2, "m", "{'asin': 'b', 'categories': []}"),
            (3, "m", "{'asin': 'c', 'categories': [[]]}"),
            (4, "m", "{'asin': 'd', 'title': 'cut"),
            (5, "m", ""),
            (6, "m", "{'asin': 'e', 'categories': [['A', 'B'], ['C']], 'salesRank': {'A': 3}}")]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line string")
    records = {r.line_id: r for r in C.read_literal_records(df).collect()}
    assert records[1].title == "café" and records[1].brand == "x" and records[1].price is None
    assert records[2].categories == []
    assert records[4].corrupt_record is not None and records[5].corrupt_record == ""
    typed, bad = C.ingest_catalog_lines(df)
    t = {r.line_id: r for r in typed.collect()}
    assert t[2].categories is None and t[3].categories == [] and t[6].categories == ["A", "B"]
    assert t[6].sales_rank == {"A": 3}
    assert sorted(r.line_id for r in bad.collect()) == [4, 5]


def test_read_products_round_trip(spark, sf_odd, scratch):
    catalog = breakdowns.primary_category_path(read_table(spark, sf_odd, "catalog"))
    path = os.path.join(scratch, "products_json")
    C.catalog_json_lines(catalog).write.mode("overwrite").text(path)
    back = C.read_products(spark, path)
    cols = ["asin", "title", "price", "sales_rank", "brand", "categories"]
    assert_same_rows(back, catalog, cols, rel=1e-7)


def test_product_scores_text_round_trip(spark, sf_odd, scratch):
    ps = scoring.product_scores(read_table(spark, sf_odd, "raw_reviews"))
    path = os.path.join(scratch, "ps_text")
    T.write_lines(T.product_score_lines(ps), path)
    back = T.read_product_score_lines(spark, path)
    cols = ["asin", "avg_rating", "weighted_rating", "c1", "c2", "c3", "c4", "c5",
            "w1", "w2", "w3", "w4", "w5", "n_reviews"]
    assert_same_rows(back, ps, cols, rel=0, abs_tol=0)
    for line in open(glob.glob(os.path.join(path, "part-*"))[0], encoding="utf-8"):
        value = ast.literal_eval(line)
        assert len(value) == 6 and set(value[3]) == {1, 2, 3, 4, 5}


def test_reviewer_scores_text_round_trip(spark, sf_odd, scratch):
    rs = scoring.reviewer_scores(read_table(spark, sf_odd, "raw_reviews"))
    path = os.path.join(scratch, "rs_text")
    T.write_lines(T.reviewer_score_lines(rs), path, single_file=True)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    back = T.read_reviewer_score_lines(spark, path)
    assert_same_rows(back, rs, ["reviewer_id", "score", "c1", "c2", "c3", "c4", "c5"],
                     rel=0, abs_tol=0)


def test_group_text_keeps_awkward_names(spark, scratch):
    names = ["Acme", None, "", "O'Brien, Sons", 'Say "hi"', "Brûlane", "back\\slash", "tab\tx"]
    groups = spark.createDataFrame([(n, 0.25 * i, i + 1, i + 1) for i, n in enumerate(names)],
                                   "brand string, avg_inflation double, n_products long, position long")
    path = os.path.join(scratch, "group_text")
    lines = T.group_shift_lines(groups)
    for r in lines.collect():
        brand, infl, n = ast.literal_eval(r.line)
        assert brand == names[r.position - 1] and n == r.position
    T.write_lines(lines, path, order_by="position")
    back = T.read_group_shift_lines(spark, path)
    assert_same_rows(back, groups, ["brand", "avg_inflation", "n_products"], rel=0, abs_tol=0)
    # Other quoting styles read back the same.
    alt = os.path.join(scratch, "group_text_alt")
    with open(os.path.join(scratch, "alt.txt"), "w", encoding="utf-8") as fh:
        fh.write("(u'Acme', 2.5e-1, 120)\n(None, -0.5, 7)\n('short',)\n")
    os.makedirs(alt, exist_ok=True)
    os.replace(os.path.join(scratch, "alt.txt"), os.path.join(alt, "part-0.txt"))
    rows = {r.brand: (r.avg_inflation, r.n_products) for r in T.read_group_shift_lines(spark, alt).collect()}
    assert rows == {"Acme": (0.25, 120), None: (-0.5, 7)}


def test_averages_text_layout(spark, scratch):
    df = spark.createDataFrame([("p1", 3.8, 5), (None, None, 2), ("p, 2", 4.0078125, 3)],
                               "asin string, avg_rating double, n_reviews long")
    lines = {r.asin: r.line for r in T.product_average_lines(df).collect()}
    assert lines["p1"] == "p1, 3.800000, 5"
    assert lines[None] == "None, None, 2"
    assert lines["p, 2"] in ("p, 2, 4.007813, 3", "p, 2, 4.007812, 3")
    path = os.path.join(scratch, "avg_text")
    T.write_lines(T.product_average_lines(df), path)
    back = {r.asin: (r.avg_rating, r.n_reviews) for r in T.read_product_average_lines(spark, path).collect()}
    assert back["p1"] == (3.8, 5) and back[None] == (None, 2) and back["p, 2"][1] == 3


def test_rating_counts_text(spark, sf_odd):
    from ratewise.operators.distributions import rating_counts
    counts = rating_counts(read_table(spark, sf_odd, "raw_reviews"))
    for r in T.rating_count_lines(counts).collect():
        value, n = ast.literal_eval(r.line)
        assert (value is None and r.overall is None) or value == pytest.approx(r.overall)
    total = sum(ast.literal_eval(r.line)[1] for r in T.rating_count_lines(counts).collect())
    assert total == read_table(spark, sf_odd, "raw_reviews").count()
    assert counts.agg(F.sum("n")).first()[0] == total


def test_rating_counts_from_json_non_numbers(spark):
    # Made-up dump lines for the test.
    rows = [(1, "f", '{"overall": "NaN"}'), (2, "f", '{"overall": "Infinity"}'),
            (3, "f", '{"overall": 5}'), (4, "f", '{"overall": "5.0"}'),
            (5, "f", '{"overall": true}'), (6, "f", '{"overall": [5]}'),
            (7, "f", '  {"overall": 5.0}  '), (8, "f", '{"overall": 4.0'), (9, "f", "")]
    df = spark.createDataFrame(rows, "line_id long, source_file string, line string")
    got = {r.overall: r.n for r in R.rating_counts_from_json(df).collect()}
    assert got == {None: 5, 5.0: 2}


def test_dump_files_convert_and_count(spark, sf_odd, scratch):
    reviews = read_table(spark, sf_odd, "raw_reviews")
    dump = os.path.join(scratch, "dump_for_convert")
    R.segment_reviews(reviews, dump, rows_per_file=1000)
    table = R.convert_to_parquet(spark, dump, os.path.join(scratch, "converted"))
    assert_same_rows(table, reviews, R.REVIEW_COLUMNS, rel=1e-6)
    from ratewise.operators.distributions import rating_counts
    expected = {(None if r.overall is None else float(r.overall)): r.n
                for r in rating_counts(reviews).collect()}
    got = {r.overall: r.n for r in R.rating_counts_from_dump(spark, dump, partitions=4).collect()}
    assert got == expected
