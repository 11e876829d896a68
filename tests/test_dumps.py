"""Dump files: every line accounted for, and the way from gzipped files to served pages."""

from __future__ import annotations

import gzip
import os

from ratewise import cli
from ratewise.operators import breakdowns, scoring
from ratewise.sources import dumps
from ratewise.sources.tables import read_table
from tests.conftest import assert_same_rows
from tests.test_sources import py_review


def write_files(lines, folder):
    """One file for each source_file, gzipped if its name says so; returns the text of each."""
    os.makedirs(folder)
    texts = {}
    for r in lines.orderBy("source_file", "line_id").collect():
        texts[r.source_file] = texts.get(r.source_file, "") + r.line + "\n"
    for name, text in texts.items():
        with (gzip.open if name.endswith(".gz") else open)(f"{folder}/{name}", "wb") as file:
            file.write(text.encode())
    return texts


def test_every_line_is_accounted_for(spark, sf_odd, scratch):
    odd = spark.createDataFrame(
        [(1, "odd.json", '{"asin":"A",\n"overall":5}'),  # a line feed inside splits the line
         (2, "odd.json", '{"asin":"A"}\r'), (3, "odd.json", ""), (4, "odd.json", '{"asin":"a"}')],
        "line_id long, source_file string, line string")
    lines = read_table(spark, sf_odd, "review_lines").select(odd.columns)
    texts = write_files(lines.unionByName(odd), f"{scratch}/dump/reviews")
    catalog = read_table(spark, sf_odd, "catalog_lines")
    write_files(catalog, f"{scratch}/dump/catalog")
    account = dumps.ingest_dumps(spark, f"{scratch}/dump/reviews", f"{scratch}/dump/catalog",
                                 f"{scratch}/dump/out", partitions=5)
    found = {r.source_file: tuple(r)[2:] for r in account.collect() if r.dump == "reviews"}
    for name, text in texts.items():
        parsed = [py_review(line) for line in text.split("\n")[:-1]]
        rows = [p for p in parsed if p]
        assert found[name] == (len(parsed), len(rows), len(parsed) - len(rows),
                               len({p[1] for p in rows} - {None}))
    assert len(found) == len(texts) and found["odd.json"] == (5, 2, 3, 2)
    bad = dumps.quarantined_lines(spark, f"{scratch}/dump/out", "reviews")
    assert bad.count() == sum(n[2] for n in found.values()) and bad.where("line IS NULL").count() == 0
    assert account.where("dump = 'catalog'").agg({"n_lines": "sum"}).first()[0] == catalog.count()


def test_no_readable_line(spark, scratch):
    os.makedirs(f"{scratch}/dump-empty")
    open(f"{scratch}/dump-empty/a.json", "w").close()
    account = dumps.ingest_dumps(spark, *[f"{scratch}/dump-empty"] * 2, f"{scratch}/dump-empty-out")
    assert account.collect() == []
    assert dumps.typed_rows(spark, f"{scratch}/dump-empty-out", "catalog").count() == 0


def test_counts_and_extremes_by_command(spark, sf_odd, scratch):
    write_files(read_table(spark, sf_odd, "review_lines"), f"{scratch}/command/reviews")
    text = cli.run(["rating-counts", f"{scratch}/command/reviews", f"{scratch}/command/counts",
                    "--single-file"], spark)
    assert text.where("value LIKE '(5.0, %'").count() == 1
    scores = f"{scratch}/command/scores"
    scoring.product_scores(read_table(spark, sf_odd, "raw_reviews")).write.parquet(scores)
    cli.run(["brands", f"{sf_odd}/catalog.parquet", scores, f"{scratch}/command/brands"], spark)
    extremes = cli.run(["extremes", f"{scratch}/command/brands/brand_shift_text", "--k", "3",
                        "--min-products", "2"], spark)
    right = breakdowns.extreme_groups(breakdowns.brand_shift(
        read_table(spark, sf_odd, "catalog"), spark.read.parquet(scores)), "brand", 2, 3)
    assert_same_rows(extremes, right, right.columns)
