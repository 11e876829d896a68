"""Stored product pages, crawl items and the highlight study."""

from __future__ import annotations

import json
import glob
import os
import re
from html.parser import HTMLParser

import pytest

from ratewise.operators import crawl
from ratewise.operators import crawl_sql as Q
from ratewise.sources.tables import read_table
from tests.conftest import assert_same_rows, duck

PAGE_SCHEMA = "fetch_id long, asin string, fetched_at timestamp, http_status int, html string"

# A made-up page in the layout of the stored fetches.
EXAMPLE_PAGE = """<html><body>
<a class="a-link-normal a-text-normal product-reviews-link">See all</a>
<a class="a-link-normal a-text-normal product-reviews-link"> 1,250 </a>
<table id="histogramTable">
  <tr class="a-histogram-row"><td class="a-nowrap"><a title="5 stars represent 50% of rating">5</a></td></tr>
  <tr class="a-histogram-row"><td class="a-nowrap"><a title="4 stars represent 25% of rating">4</a></td></tr>
  <tr class="a-histogram-row"><td class="a-nowrap">3</td></tr>
  <tr class="a-histogram-row"><td class="a-nowrap">2</td></tr>
  <tr class="a-histogram-row"><td class="a-nowrap"><a title="1 star represent 25% of rating">1</a></td></tr>
</table>
<div id="revMHRL">
  <div class="a-section"><div class="a-icon-row"><a class="a-link-normal" title="4.0 out of 5 stars"></a></div></div>
</div>
<div class="a-section"><div class="a-icon-row"><a class="a-link-normal" title="1.0 out of 5 stars"></a></div></div>
</body></html>"""


class _BruteTotals(HTMLParser):
    """Plain walk of a page: review-count link texts and histogram titles."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.link_depth = 0
        self.link_texts = []
        self.in_table = False
        self.saw_table = False
        self.titles = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        cls = (a.get("class") or "").split()
        if tag == "a" and {"a-link-normal", "a-text-normal", "product-reviews-link"} <= set(cls):
            self.link_depth = 1
            self.link_texts.append("")
        if tag == "table" and a.get("id") == "histogramTable":
            self.in_table = self.saw_table = True
        if tag == "a" and self.in_table and a.get("title"):
            self.titles.append(a["title"])

    def handle_endtag(self, tag):
        if tag == "a":
            self.link_depth = 0
        if tag == "table":
            self.in_table = False

    def handle_data(self, data):
        if self.link_depth:
            self.link_texts[-1] += data


def brute_totals(html):
    if html is None:
        return None
    p = _BruteTotals()
    p.feed(html)
    if len(p.link_texts) < 2 or not p.saw_table:
        return None
    digits = re.sub(r"[\s,]", "", p.link_texts[1])
    if not digits.isdigit():
        return None
    total = int(digits)
    out = [0] * 5
    seen = set()
    for title in p.titles:
        m = re.match(r"\s*(\d)\s+stars?\s+represent\s+(\d+(?:\.\d+)?)\s*%\s+of\s+rating", title)
        if m and 1 <= int(m.group(1)) <= 5 and int(m.group(1)) not in seen:
            seen.add(int(m.group(1)))
            x = total * (float(m.group(2)) / 100.0)
            out[int(m.group(1)) - 1] = int(x + 0.5) if x >= 0 else -int(-x + 0.5)
    return total, out


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_crawl_sums_match_reference_sql(request, spark, which):
    sf_dir = request.getfixturevalue(which)
    items = crawl.read_crawl(read_table(spark, sf_dir, "crawl_items"))
    assert_same_rows(crawl.crawl_star_totals(items), duck(sf_dir, Q.CRAWL_STAR_TOTALS_SQL),
                     ["star", "total", "highlighted"])
    assert_same_rows(crawl.highlight_bias(items), duck(sf_dir, Q.HIGHLIGHT_BIAS_SQL),
                     ["star", "total", "highlighted", "total_share", "highlighted_share"])


def test_published_highlight_shares(spark):
    totals = [5949, 8709, 9971, 22458, 79105]
    highlighted = [568, 926, 933, 2258, 7424]
    row = {"asin": "x", "total": {s: totals[s - 1] for s in range(1, 6)},
           "highlighted": {s: highlighted[s - 1] for s in range(1, 6)}}
    df = spark.createDataFrame([row], "asin string, total map<int,bigint>, highlighted map<int,bigint>")
    got = {r.star: r for r in crawl.highlight_bias(df).collect()}
    for star, share in zip(range(1, 6), [0.0471, 0.0690, 0.0790, 0.1780, 0.6269]):
        assert got[star].total_share == pytest.approx(share, abs=5e-5)
    for star, share in zip(range(1, 6), [0.0469, 0.0765, 0.0771, 0.1865, 0.6131]):
        assert got[star].highlighted_share == pytest.approx(share, abs=5e-5)


def test_read_crawl_rules(spark):
    rows = [("A\n", [("1", 3.0), ("5", 6.0)], None), ("A\n", [], [("4", 1.0)])]
    df = spark.createDataFrame(rows, "asin string, total array<struct<star:string,count:double>>, "
                                     "helpful array<struct<star:string,count:double>>")
    got = crawl.read_crawl(df).collect()
    assert got[0].asin == "A" and got[0].total == {1: 3, 2: 0, 3: 0, 4: 0, 5: 6}
    assert got[0].highlighted is None and got[1].total == {s: 0 for s in range(1, 6)}


def test_sample_is_stable_and_distinct(spark, sf_mid):
    catalog = read_table(spark, sf_mid, "catalog")
    a = [r.asin for r in crawl.sample_products(catalog, n=50, seed=3).collect()]
    b = [r.asin for r in crawl.sample_products(catalog.repartition(5), n=50, seed=3).collect()]
    assert sorted(a) == sorted(b) and len(set(a)) == 50
    codes = {r.asin for r in catalog.select("asin").distinct().collect()}
    assert set(a) <= codes
    assert crawl.sample_products(catalog, n=10 ** 6).count() == len(codes)
    c = {r.asin for r in crawl.sample_products(catalog, n=50, seed=4).collect()}
    assert c != set(a)
