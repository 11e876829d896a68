"""The command-line jobs chain through locations like the batch scripts they replace."""

from __future__ import annotations

import os
import tempfile

from ratewise import cli
from ratewise.operators import scoring
from ratewise.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_jobs_chain_through_paths(spark, sf_odd):
    out = tempfile.mkdtemp(prefix="ratewise-cli-")
    reviews = os.path.join(sf_odd, "raw_reviews.parquet")
    products = cli.run(["scores", reviews, f"{out}/scores"], spark)
    assert_same_rows(products, scoring.product_scores(read_table(spark, sf_odd, "raw_reviews")),
                     ["asin", "avg_rating", "weighted_rating", "n_reviews", "total_weight"])
    brands = cli.run(["brands", os.path.join(sf_odd, "catalog.parquet"),
                      f"{out}/scores/product_scores", f"{out}/brands"], spark)
    assert brands.count() > 0
    assert os.path.isdir(f"{out}/brands/brand_shift_text")
    counts = cli.run(["publish", reviews, os.path.join(sf_odd, "catalog.parquet"),
                      f"{out}/scores/reviewer_scores", f"{out}/scores/product_scores",
                      f"{out}/store"], spark)
    assert {r.table for r in counts.collect()} == {"serving_reviews", "serving_reviewers",
                                                   "serving_products"}
    merged = cli.run(["merge", f"{out}/store", os.path.join(sf_odd, "review_lines.parquet")], spark)
    assert merged.count() > 0
