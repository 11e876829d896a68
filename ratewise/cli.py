"""Command-line entry to the whole jobs, one subcommand each.

    spark-submit ratewise/cli.py scores REVIEWS OUT [--single-file]
    spark-submit ratewise/cli.py averages REVIEWS OUT
    spark-submit ratewise/cli.py brands CATALOG SCORES OUT
    spark-submit ratewise/cli.py categories CATALOG SCORES OUT
    spark-submit ratewise/cli.py ingest-reviews LINES OUT
    spark-submit ratewise/cli.py ingest-catalog LINES OUT
    spark-submit ratewise/cli.py ingest-dumps REVIEW_FILES CATALOG_FILES OUT [--partitions N]
    spark-submit ratewise/cli.py rating-counts REVIEW_FILES OUT [--single-file]
    spark-submit ratewise/cli.py extremes SHIFT_TEXT [--group NAME] [--k 15] [--min-products 101]
    spark-submit ratewise/cli.py publish REVIEWS CATALOG REVIEWER_SCORES PRODUCT_SCORES STORE
    spark-submit ratewise/cli.py raw-to-serving REVIEW_LINES CATALOG_LINES OUT
    spark-submit ratewise/cli.py merge STORE LINES
    spark-submit ratewise/cli.py compact STORE

Inputs are Parquet tables (LINES: line_id, source_file, line), except dump files (text, gzipped
or not) and SHIFT_TEXT, the tuple text that brands and categories write. Outputs must
not exist yet, except STORE, which gains a new generation.
"""

from __future__ import annotations

import argparse
import os
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ratewise", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("scores", help="score reviewers, rescore products, export tuple text")
    s.add_argument("reviews")
    s.add_argument("out")
    s.add_argument("--model", default="normal", choices=["normal", "uniform", "smooth"])
    s.add_argument("--single-file", action="store_true")

    s = sub.add_parser("averages", help="product mean ratings as 'asin, mean, count' text")
    s.add_argument("reviews")
    s.add_argument("out")
    s.add_argument("--single-file", action="store_true")

    for name in ("brands", "categories"):
        s = sub.add_parser(name, help=f"rating inflation per {name[:-1]}, in order of support")
        s.add_argument("catalog")
        s.add_argument("scores")
        s.add_argument("out")
        s.add_argument("--min-reviews", type=int, default=5)
        s.add_argument("--single-file", action="store_true")

    for name in ("ingest-reviews", "ingest-catalog"):
        s = sub.add_parser(name, help="typed table and quarantine from dump lines")
        s.add_argument("lines")
        s.add_argument("out")

    s = sub.add_parser("ingest-dumps", help="typed tables and quarantined lines from dump files")
    for a in ("reviews", "catalog", "out"):
        s.add_argument(a)
    s.add_argument("--partitions", type=int)

    s = sub.add_parser("rating-counts", help="reviews per rating of dump files, as tuple text")
    s.add_argument("reviews")
    s.add_argument("out")
    s.add_argument("--single-file", action="store_true")

    s = sub.add_parser("extremes", help="groups whose ratings shift least and most")
    s.add_argument("shift_text")
    s.add_argument("--group", default="brand")
    s.add_argument("--k", type=int, default=15)
    s.add_argument("--min-products", type=int, default=101)

    s = sub.add_parser("publish", help="serving tables from reviews, catalog and score tables")
    for a in ("reviews", "catalog", "reviewer_scores", "product_scores", "store"):
        s.add_argument(a)

    s = sub.add_parser("raw-to-serving", help="dump lines to score and serving tables")
    s.add_argument("review_lines")
    s.add_argument("catalog_lines")
    s.add_argument("out")

    s = sub.add_parser("merge", help="merge newly arrived review lines into a store")
    s.add_argument("store")
    s.add_argument("lines")

    s = sub.add_parser("compact", help="fold a store's merges into a new generation")
    s.add_argument("store")
    return p


def run(argv: list[str], spark=None):
    """Run one job; returns the job's result DataFrame."""
    from ratewise.plans import breakdown_job, incremental, publish, scoring_job
    from ratewise.session import get_session
    from ratewise.operators import breakdowns
    from ratewise.sources import catalog, dumps, reviews, tuple_text

    args = _parser().parse_args(argv)
    spark = spark or get_session(f"ratewise-{args.job}")
    if args.job == "scores":
        return scoring_job.alternate_scores(spark, args.reviews, args.out, args.model,
                                            args.single_file)
    if args.job == "averages":
        return scoring_job.product_averages_job(spark, args.reviews, args.out, args.single_file)
    if args.job == "brands":
        return breakdown_job.brand_breakdown_job(spark, args.catalog, args.scores, args.out,
                                                 args.min_reviews, args.single_file)
    if args.job == "categories":
        return breakdown_job.category_breakdown_job(spark, args.catalog, args.scores, args.out,
                                                    args.min_reviews, args.single_file)
    if args.job == "ingest-reviews":
        return reviews.ingest_reviews(spark, args.lines, args.out)
    if args.job == "ingest-catalog":
        return catalog.ingest_catalog(spark, args.lines, args.out)
    if args.job == "ingest-dumps":
        return dumps.ingest_dumps(spark, args.reviews, args.catalog, args.out, args.partitions)
    if args.job == "rating-counts":
        counts = reviews.rating_counts_from_dump(spark, args.reviews)
        tuple_text.write_lines(tuple_text.rating_count_lines(counts), args.out, single_file=args.single_file)
        return spark.read.text(args.out)
    if args.job == "extremes":
        groups = tuple_text.read_group_shift_lines(spark, args.shift_text, args.group)
        return breakdowns.extreme_groups(groups, args.group, args.min_products, args.k)
    if args.job == "publish":
        return publish.publish_serving_tables(spark, args.reviews, args.catalog,
                                              args.reviewer_scores, args.product_scores, args.store)
    if args.job == "raw-to-serving":
        return publish.raw_to_serving(spark, args.review_lines, args.catalog_lines, args.out)
    if args.job == "merge":
        return incremental.merge_review_batch(spark, args.store, args.lines)
    return incremental.compact_store(spark, args.store)


def main(argv: list[str] | None = None) -> None:
    result = run(sys.argv[1:] if argv is None else argv)
    result.show(20, truncate=False)


if __name__ == "__main__":
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    main()
