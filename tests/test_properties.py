"""Properties of the trust model and the weighted ratings, on generated histories."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratewise.operators import scoring

REVIEW_SCHEMA = ("reviewer_id string, asin string, reviewer_name string, helpful array<int>, "
                 "review_text string, overall float, summary string, unix_review_time bigint, "
                 "review_time string")
SHARES = (0.07, 0.24, 0.38, 0.24, 0.07)


def round_half_up(x: float) -> float:
    return math.floor(x + 0.5) if x >= 0 else -math.floor(-x + 0.5)


def python_score(counts) -> float:
    """The trust model written out in plain Python, same order of operations."""
    c = [float(x) for x in counts]
    n = c[0] + c[1] + c[2] + c[3] + c[4]
    kept = [ci if ci < p * n else float(round_half_up(p * n)) for p, ci in zip(SHARES, c)]
    total = kept[0] + kept[1] + kept[2] + kept[3] + kept[4]
    balance = max((min(total / n, 1.0) - 0.07) / 0.93, 0.0)
    activity = 1.0 / (1.0 + math.exp(math.floor((10 - n) / 5.0)))
    return balance * activity


histories = st.lists(st.integers(min_value=0, max_value=40), min_size=5, max_size=5).filter(
    lambda c: sum(c) > 0)


def _reviews(spark, rows):
    data = []
    for rid, counts in rows:
        for star, c in enumerate(counts, start=1):
            data += [(rid, f"p{star}", None, None, None, float(star), None, 0, None)] * c
    return spark.createDataFrame(data, REVIEW_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(histories, min_size=1, max_size=12))
def test_scores_match_plain_python(spark, many):
    rows = [(f"u{i}", counts) for i, counts in enumerate(many)]
    got = {r.reviewer_id: r for r in scoring.reviewer_scores(_reviews(spark, rows)).collect()}
    for rid, counts in rows:
        expected = python_score(counts)
        r = got[rid]
        assert 0.0 <= r.score <= 1.0
        assert math.isclose(r.score, expected, rel_tol=1e-12, abs_tol=1e-15)
        scaled = expected * 100
        if abs(scaled - round(scaled)) > 1e-9:
            assert r.units == math.floor(scaled)
        assert r.n_reviews == sum(counts)


names = st.one_of(st.none(), st.text(
    alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=1, max_size=20, unique=True))
def test_tuple_text_round_trips_any_name(spark, scratch, brands):
    import ast
    import os
    import uuid

    from ratewise.sources import tuple_text as T
    rows = [(b, 0.1 * i, i + 1, i + 1) for i, b in enumerate(brands)]
    groups = spark.createDataFrame(
        rows, "brand string, avg_inflation double, n_products long, position long")
    lines = T.group_shift_lines(groups).collect()
    for r in lines:
        brand, inflation, n = ast.literal_eval(r.line)
        assert brand == brands[r.position - 1] and n == r.position
    path = os.path.join(scratch, f"names-{uuid.uuid4().hex}")
    T.write_lines(T.group_shift_lines(groups), path)
    back = {r.n_products: r.brand for r in T.read_group_shift_lines(spark, path).collect()}
    assert back == {i + 1: b for i, b in enumerate(brands)}


_json_values = st.one_of(
    st.none(), st.booleans(), st.text(max_size=12),
    st.integers(min_value=-2 ** 31, max_value=2 ** 31 - 1),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.lists(st.integers(min_value=0, max_value=1000), max_size=3))
_review_keys = ["reviewerID", "asin", "reviewerName", "helpful", "reviewText", "overall",
                "summary", "unixReviewTime", "reviewTime", "verified"]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dictionaries(st.sampled_from(_review_keys), _json_values, max_size=10),
                min_size=1, max_size=15), st.booleans())
def test_review_lines_read_like_python_json(spark, objects, ascii_only):
    import json

    from ratewise.sources import reviews as R
    from tests.test_sources import py_review

    lines = [json.dumps(o, ensure_ascii=ascii_only) for o in objects]
    df = spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)],
                               "line_id long, source_file string, line string")
    got = {r.line_id: r for r in R.read_reviews(df).collect()}
    assert set(got) == set(range(len(lines)))
    for i, line in enumerate(lines):
        expected = py_review(line)
        row = got[i]
        actual = tuple(row[c] for c in R.REVIEW_COLUMNS)
        for a, e in zip(actual, expected):
            if isinstance(e, float) and a is not None:
                assert math.isclose(a, e, rel_tol=1e-6, abs_tol=1e-30)
            else:
                assert a == e, (line, actual, expected)


_catalog_records = st.fixed_dictionaries({}, optional={
    "asin": st.text(max_size=10),
    "title": st.one_of(st.none(), st.text(max_size=20)),
    "brand": st.one_of(st.none(), st.text(max_size=10)),
    "price": st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32)),
    "salesRank": st.dictionaries(st.text(min_size=1, max_size=8),
                                 st.integers(min_value=0, max_value=10 ** 6), max_size=3),
    "categories": st.lists(st.lists(st.text(max_size=8), max_size=3), max_size=3),
})


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_catalog_records, min_size=1, max_size=12))
def test_catalog_literals_read_like_python(spark, records):
    from ratewise.sources import catalog as C

    lines = [repr(r) for r in records]
    df = spark.createDataFrame([(i, "m", line) for i, line in enumerate(lines)],
                               "line_id long, source_file string, line string")
    got = {r.line_id: r for r in C.read_literal_records(df).collect()}
    for i, record in enumerate(records):
        row = got[i]
        assert row.corrupt_record is None
        assert row.asin == record.get("asin") and row.title == record.get("title")
        assert row.brand == record.get("brand")
        assert row.categories == record.get("categories")
        assert (row.sales_rank if row.sales_rank is not None else None) == record.get("salesRank")
        price = record.get("price")
        assert (row.price is None) == (price is None)
        if price is not None:
            assert math.isclose(row.price, price, rel_tol=1e-12, abs_tol=1e-300)


def test_equal_weights_give_the_plain_mean(spark):
    # Every reviewer has the same balanced ten-review history, so every review
    # weighs the same positive number of units.
    rows = []
    for i in range(6):
        for star, c in enumerate((1, 2, 4, 2, 1), start=1):
            rows += [(f"u{i}", f"p{(i + j) % 4}", None, None, None, float(star), None, 0, None)
                     for j in range(c)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    assert {r.units for r in scoring.reviewer_scores(df).collect()} == {49}
    for r in scoring.product_scores(df).collect():
        assert math.isclose(r.weighted_rating, r.avg_rating, rel_tol=1e-12)
        assert r.total_weight == 49 * r.n_reviews
