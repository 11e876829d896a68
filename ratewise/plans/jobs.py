"""Every query of the package as a function of (spark, root).

``root`` is a folder holding the project tables as ``<name>.parquet``. Each
function reads what it needs and returns a lazy DataFrame; jobs that write
results do so below the shared work folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import (breakdowns, crawl, distributions, lookups, quality, scoring,
                                serving, shifts, studies)
from ratewise.plans import breakdown_job, incremental, publish, scoring_job
from ratewise.session import checkpoint_root, scratch_dir
from ratewise.sources import catalog as catalog_src
from ratewise.sources import pages as pages_src
from ratewise.sources import reviews as reviews_src
from ratewise.sources import tuple_text
from ratewise.sources.tables import read_table
from ratewise.streaming import keyed_table
from ratewise.streaming import reviews_stream as stream


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_reviews")


# Reviewer trust and product scores

def reviewer_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer's valid-star reviews counted per star."""
    return scoring.reviewer_histograms(_reviews(spark, root))


def normal_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer's overlap with the bell-shaped ideal history."""
    return scoring.normal_balance(_reviews(spark, root))


def uniform_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer's overlap with the flat ideal history."""
    return scoring.uniform_balance(_reviews(spark, root))


def activity_weight(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer's stepped logistic weight of review count."""
    return scoring.activity_weight(_reviews(spark, root), stepped=True)


def activity_weight_smooth(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer's smooth logistic weight of review count."""
    return scoring.activity_weight(_reviews(spark, root), stepped=False)


def reviewer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Trust score and weight units of every reviewer."""
    return scoring.reviewer_scores(_reviews(spark, root))


def reviewer_scores_uniform(spark: SparkSession, root: str) -> DataFrame:
    """Alternative trust score with the flat ideal."""
    return scoring.reviewer_scores_uniform(_reviews(spark, root))


def attach_reviewer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every review with its author's trust score and weight units."""
    return scoring.attach_reviewer_scores(_reviews(spark, root))


def product_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Per product: reviews and weight units per star."""
    return scoring.product_histograms(_reviews(spark, root))


def product_scores(spark: SparkSession, root: str) -> DataFrame:
    """Plain and trust-weighted rating of every product."""
    return scoring.product_scores(_reviews(spark, root))


def product_scores_uniform(spark: SparkSession, root: str) -> DataFrame:
    """Product ratings weighted by the uniform-balance trust score."""
    return scoring.product_scores_uniform(_reviews(spark, root))


def product_scores_smooth(spark: SparkSession, root: str) -> DataFrame:
    """Product ratings weighted with the smooth activity curve."""
    return scoring.product_scores_smooth(_reviews(spark, root))


def scoring_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Weighted ratings under the normal and the uniform model side by side."""
    return scoring.scoring_model_comparison(_reviews(spark, root))


# Distributions

def _product_scores(spark: SparkSession, root: str) -> DataFrame:
    return scoring.product_scores(_reviews(spark, root))


def rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per exact rating value."""
    return distributions.rating_counts(_reviews(spark, root))


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, share, total and weighted mean of the rating values."""
    return distributions.rating_summary(_reviews(spark, root))


def product_averages(spark: SparkSession, root: str) -> DataFrame:
    """Every product's mean rating and count, also exported as text."""
    out = scratch_dir(spark, "product_averages")
    return scoring_job.product_averages_job(spark, f"{root}/raw_reviews.parquet", out)


def half_star_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Products per displayed half-star value of their mean rating."""
    return distributions.half_star_distribution(
        distributions.product_averages(_reviews(spark, root)))


def share_at_or_above(spark: SparkSession, root: str) -> DataFrame:
    """Share of products displaying at least each half-star value."""
    return distributions.share_at_or_above(half_star_distribution(spark, root))


def half_star_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Half-star counts of plain and weighted product ratings."""
    return distributions.half_star_comparison(_product_scores(spark, root))


def score_change_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rating change under trust weighting in 100 equal bins."""
    return distributions.score_change_histogram(_product_scores(spark, root))


def rating_series_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Plain and weighted ratings in 25 equal bins each."""
    return distributions.rating_series_histogram(_product_scores(spark, root))


def product_histogram_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each product's star histograms as shares."""
    return distributions.product_histogram_shares(_product_scores(spark, root))


def reviewer_histogram_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each reviewer's star histogram as shares."""
    return distributions.reviewer_histogram_shares(
        scoring.reviewer_histograms(_reviews(spark, root)))


def reviewer_weight_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers and reviews per weight unit of the trust model."""
    return distributions.reviewer_weight_distribution(
        scoring.reviewer_scores(_reviews(spark, root)))


# Rating shift

def score_shift(spark: SparkSession, root: str) -> DataFrame:
    """Inflation and change of every product's rating."""
    return shifts.score_shift(_product_scores(spark, root))


def products_with_min_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least five valid-star reviews."""
    return shifts.products_with_min_reviews(_product_scores(spark, root))


def largest_rating_drops(spark: SparkSession, root: str) -> DataFrame:
    """Products ranked by how far trust weighting lowers their rating."""
    return shifts.largest_rating_drops(_product_scores(spark, root))


def zero_weight_products(spark: SparkSession, root: str) -> DataFrame:
    """Products none of whose reviewers carries trust weight."""
    reviews = _reviews(spark, root)
    return shifts.zero_weight_products(reviews, scoring.product_scores(reviews))


# Scoring job

def alternate_scores(spark: SparkSession, root: str) -> DataFrame:
    """The whole scoring run, writing reviewer and product score tables."""
    out = scratch_dir(spark, "alternate_scores")
    return scoring_job.alternate_scores(spark, f"{root}/raw_reviews.parquet", out)


# Breakdowns

def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog")


def explode_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per name on each product's first category path."""
    return breakdowns.explode_categories(_catalog(spark, root))


def primary_category_path(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows keeping only their first category path."""
    return breakdowns.primary_category_path(_catalog(spark, root))


def attach_product_scores(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows with their product's ratings."""
    return breakdowns.attach_product_scores(_catalog(spark, root), _product_scores(spark, root))


def _scores_on_disk(spark: SparkSession, root: str) -> str:
    out = scratch_dir(spark, "scores")
    _product_scores(spark, root).write.parquet(out)
    return out


def brand_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating inflation per brand, written in order of support."""
    scores = _scores_on_disk(spark, root)
    return breakdown_job.brand_breakdown_job(spark, f"{root}/catalog.parquet", scores,
                                             scratch_dir(spark, "brand_breakdown"))


def category_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating inflation per category name, written in order of support."""
    scores = _scores_on_disk(spark, root)
    return breakdown_job.category_breakdown_job(spark, f"{root}/catalog.parquet", scores,
                                                scratch_dir(spark, "category_breakdown"))


def category_path_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating inflation per whole category path, written in order of support."""
    scores = _scores_on_disk(spark, root)
    return breakdown_job.category_path_breakdown_job(spark, f"{root}/catalog.parquet", scores,
                                                     scratch_dir(spark, "category_path_breakdown"))


def brand_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Brands whose ratings shift least and most, among well-supported brands."""
    groups = breakdowns.brand_shift(_catalog(spark, root), _product_scores(spark, root))
    return breakdowns.extreme_groups(groups, "brand")


def category_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Category names whose ratings shift least and most."""
    groups = breakdowns.category_shift(_catalog(spark, root), _product_scores(spark, root))
    return breakdowns.extreme_groups(groups, "category")


def category_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Each category's ten best products by weighted rating, with their place by plain rating."""
    return breakdowns.category_leaders(_catalog(spark, root), _product_scores(spark, root))


# Studies of trust weighting

def habitual_rater_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether reviewers of falling products rate other products high as well."""
    return studies.habitual_rater_check(_reviews(spark, root))


def rating_forecast_test(spark: SparkSession, root: str) -> DataFrame:
    """How well plain and weighted ratings foresee later reviews."""
    return studies.rating_forecast_test(_reviews(spark, root))


def highlight_choice_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Stars of reviews highlighted by votes and by author trust, beside those of all."""
    return studies.highlight_choice_comparison(_reviews(spark, root))


# Text interchange

def _kept(df: DataFrame) -> DataFrame:
    """``df`` computed once into the reliable checkpoint folder, for writing and returning."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def export_rating_counts_text(spark: SparkSession, root: str) -> DataFrame:
    """Rating counts as tuple text lines."""
    lines = _kept(tuple_text.rating_count_lines(distributions.rating_counts(_reviews(spark, root))))
    tuple_text.write_lines(lines, scratch_dir(spark, "rating_counts_text"))
    return lines


def export_product_averages_text(spark: SparkSession, root: str) -> DataFrame:
    """Product means and counts in the comma-separated averages layout."""
    lines = _kept(tuple_text.product_average_lines(
        distributions.product_averages(_reviews(spark, root))))
    tuple_text.write_lines(lines, scratch_dir(spark, "product_averages_text"))
    return lines


def export_reviewer_scores_text(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer scores with histograms as tuple text lines."""
    lines = _kept(tuple_text.reviewer_score_lines(scoring.reviewer_scores(_reviews(spark, root))))
    tuple_text.write_lines(lines, scratch_dir(spark, "reviewer_scores_text"))
    return lines


def export_product_scores_text(spark: SparkSession, root: str) -> DataFrame:
    """Product scores with both histograms as tuple text lines."""
    lines = _kept(tuple_text.product_score_lines(_product_scores(spark, root)))
    tuple_text.write_lines(lines, scratch_dir(spark, "product_scores_text"))
    return lines


def export_group_shift_text(spark: SparkSession, root: str) -> DataFrame:
    """Brand breakdown rows as tuple text lines in order of support."""
    groups = breakdowns.brand_shift(_catalog(spark, root), _product_scores(spark, root))
    lines = _kept(tuple_text.group_shift_lines(groups, "brand"))
    tuple_text.write_lines(lines, scratch_dir(spark, "group_shift_text"), order_by="position")
    return lines


def import_product_scores_text(spark: SparkSession, root: str) -> DataFrame:
    """Product scores read back from the scoring job's tuple text."""
    out = scratch_dir(spark, "scores_text")
    scoring_job.alternate_scores(spark, f"{root}/raw_reviews.parquet", out)
    return tuple_text.read_product_score_lines(spark, f"{out}/product_scores_text")


def import_reviewer_scores_text(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer scores read back from the scoring job's tuple text."""
    out = scratch_dir(spark, "scores_text")
    scoring_job.alternate_scores(spark, f"{root}/raw_reviews.parquet", out)
    return tuple_text.read_reviewer_score_lines(spark, f"{out}/reviewer_scores_text")


def import_group_shift_text(spark: SparkSession, root: str) -> DataFrame:
    """Brand breakdown rows read back from the breakdown job's tuple text."""
    scores = _scores_on_disk(spark, root)
    out = scratch_dir(spark, "brand_breakdown")
    breakdown_job.brand_breakdown_job(spark, f"{root}/catalog.parquet", scores, out)
    return tuple_text.read_group_shift_lines(spark, f"{out}/brand_shift_text", "brand")


# Review and catalog dumps

def _lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review dump lines read against the nine-field review schema."""
    return reviews_src.read_reviews(_lines(spark, root, "review_lines"))


def ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review dump lines loaded into the typed review table, bad lines quarantined."""
    return reviews_src.ingest_reviews(spark, f"{root}/review_lines.parquet",
                                      scratch_dir(spark, "ingest_reviews"))


def split_helpful_votes(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with the vote pair split into two integer columns."""
    return reviews_src.split_helpful_votes(_reviews(spark, root))


def rating_counts_from_json(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per rating value straight from the dump lines."""
    return reviews_src.rating_counts_from_json(_lines(spark, root, "review_lines"))


def slice_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The first readable dump lines as a strict-JSON subset, written as one file."""
    sliced = _kept(reviews_src.slice_reviews(_lines(spark, root, "review_lines")))
    reviews_src.write_slice(sliced, scratch_dir(spark, "slice_reviews"))
    return sliced


def segment_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The review table split into JSON-lines files of bounded size, read back."""
    out = scratch_dir(spark, "segment_reviews")
    reviews_src.segment_reviews(_reviews(spark, root), out)
    return reviews_src.read_review_dump(spark, out)


def read_literal_records(spark: SparkSession, root: str) -> DataFrame:
    """Catalog dump literals parsed into typed rows, bad lines kept as text."""
    return catalog_src.read_literal_records(_lines(spark, root, "catalog_lines"))


def ingest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog dump literals loaded into the typed catalog table."""
    return catalog_src.ingest_catalog(spark, f"{root}/catalog_lines.parquet",
                                      scratch_dir(spark, "ingest_catalog"))


# Serving tables and pages

class _Serving:
    """The serving tables of one table folder, built on one reviewer-score plan.

    Queries that combine several serving tables share that plan, so Spark
    can reuse its shuffles instead of scoring the reviewers again.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.reviews = _reviews(spark, root)
        self.scores = scoring.reviewer_scores(self.reviews)
        self.catalog = _catalog(spark, root)

    def reviews_table(self) -> DataFrame:
        return serving.serving_reviews(self.reviews, self.scores)

    def reviewers_table(self) -> DataFrame:
        return serving.serving_reviewers(self.reviews, self.scores)

    def products_table(self) -> DataFrame:
        return serving.serving_products(self.catalog,
                                        scoring.product_scores(self.reviews, self.scores))


def _serving_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _Serving(spark, root).reviews_table()


def _serving_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return _Serving(spark, root).reviewers_table()


def _serving_products(spark: SparkSession, root: str) -> DataFrame:
    return _Serving(spark, root).products_table()


def serving_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review of a scored author, carrying the author's trust score."""
    return _serving_reviews(spark, root)


def serving_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Every scored reviewer with display name, histogram and score."""
    return _serving_reviewers(spark, root)


def serving_products(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogued, reviewed product with catalog fields and both ratings."""
    return _serving_products(spark, root)


def serving_reviews_collapsed(spark: SparkSession, root: str) -> DataFrame:
    """The review store keyed by product and 32-bit author score."""
    return serving.serving_reviews_collapsed(_serving_reviews(spark, root))


def top_reviews_per_product(spark: SparkSession, root: str) -> DataFrame:
    """For every product, the reviews by its ten most trusted authors."""
    reviews = _reviews(spark, root)
    return serving.top_scored_reviews(reviews, scoring.reviewer_scores(reviews))


def product_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every product page: title, both ratings and top reviews."""
    tables = _Serving(spark, root)
    return serving.product_pages(tables.products_table(),
                                 serving.top_scored_reviews(tables.reviews, tables.scores))


def reviewer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every reviewer page: name, score, histogram and recent reviews."""
    tables = _Serving(spark, root)
    return serving.reviewer_profiles(tables.reviewers_table(), tables.reviews_table())


def _most_requested(spark: SparkSession, root: str, route: str, column: str) -> str:
    """The key the request log asks for most often on ``route`` (ties: smallest key)."""
    requests = read_table(spark, root, "lookup_requests")
    row = (requests.where((F.col("route") == route) & F.col(column).isNotNull())
           .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(column)).select(column).first())
    return row[0] if row else ""


def top_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The most requested product's reviews by descending author trust."""
    asin = _most_requested(spark, root, "product", "asin")
    return serving.top_reviews(_serving_reviews(spark, root), asin)


def reviews_by_reviewer(spark: SparkSession, root: str) -> DataFrame:
    """The most requested reviewer's ten most recent reviews."""
    reviewer = _most_requested(spark, root, "reviewer", "reviewer_id")
    return serving.reviews_by_reviewer(_serving_reviews(spark, root), reviewer)


def publish_serving_tables(spark: SparkSession, root: str) -> DataFrame:
    """Score the review table and publish the three serving tables."""
    return publish.publish_from_tables(spark, _reviews(spark, root), _catalog(spark, root),
                                       scratch_dir(spark, "store"))


def raw_to_serving(spark: SparkSession, root: str) -> DataFrame:
    """From raw dump lines to score tables and serving tables."""
    return publish.raw_to_serving(spark, f"{root}/review_lines.parquet",
                                  f"{root}/catalog_lines.parquet", scratch_dir(spark, "raw"))


# Request log

def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lookup_requests")


def lookup_products(spark: SparkSession, root: str) -> DataFrame:
    """Product searches and page requests answered from the product table."""
    return lookups.lookup_products(_requests(spark, root), _serving_products(spark, root))


def lookup_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer-page requests answered from the reviewer table."""
    return lookups.lookup_reviewers(_requests(spark, root), _serving_reviewers(spark, root))


def lookup_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Single-review requests answered from the review table."""
    return lookups.lookup_reviews(_requests(spark, root), _serving_reviews(spark, root))


def resolve_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Whether each logged request finds its page."""
    tables = _Serving(spark, root)
    return lookups.resolve_lookup_requests(_requests(spark, root), tables.products_table(),
                                           tables.reviewers_table(), tables.reviews_table())


# Data quality

def review_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Review rows failing each validity check."""
    return quality.review_quality_report(_reviews(spark, root), _catalog(spark, root))


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows failing each check."""
    return quality.catalog_quality_report(_catalog(spark, root))


def repeated_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review rows present more than once, with their number of copies."""
    return quality.repeated_reviews(_reviews(spark, root))


# Stored pages and the highlight study

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_pages")


def extract_page_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total review count and per-star counts of every stored page."""
    return pages_src.extract_page_totals(_pages(spark, root))


def extract_page_highlights(spark: SparkSession, root: str) -> DataFrame:
    """Highlighted reviews per star of every stored page."""
    return pages_src.extract_page_highlights(_pages(spark, root))


def page_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Crawl items from stored pages, also written as JSON array files."""
    items = _kept(pages_src.page_histograms(_pages(spark, root)))
    pages_src.write_crawl_items(items, scratch_dir(spark, "crawl_items"))
    return items


def unreadable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetches without a readable review histogram, with the reason."""
    return pages_src.unreadable_pages(_pages(spark, root))


def read_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Saved crawl items as typed rows."""
    return crawl.read_crawl(read_table(spark, root, "crawl_items"))


def crawl_star_totals(spark: SparkSession, root: str) -> DataFrame:
    """Crawl totals and highlighted counts per star."""
    return crawl.crawl_star_totals(crawl.read_crawl(read_table(spark, root, "crawl_items")))


def highlight_bias(spark: SparkSession, root: str) -> DataFrame:
    """Star shares of all versus highlighted reviews over the crawl."""
    return crawl.highlight_bias(crawl.read_crawl(read_table(spark, root, "crawl_items")))


def page_highlight_bias(spark: SparkSession, root: str) -> DataFrame:
    """Star shares of all versus highlighted reviews from stored pages."""
    items = pages_src.page_histograms(_pages(spark, root), keep_fetched_at=True)
    return crawl.page_highlight_bias(items)


def sample_products(spark: SparkSession, root: str) -> DataFrame:
    """The random product sample of the highlight study, written as a list."""
    sample = _kept(crawl.sample_products(_catalog(spark, root)))
    crawl.write_sample(sample, scratch_dir(spark, "sample"))
    return sample


# Streaming

def _await(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def stream_ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review dump lines ingested as a stream into the typed review table."""
    work = scratch_dir(spark, "stream_ingest")
    lines = stream.read_stream(spark, root, stream.REVIEW_LINE_SCHEMA, "review_lines.parquet")
    _await(stream.stream_ingest_reviews(lines, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out/reviews")


def _review_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream.read_stream(spark, root, stream.RAW_REVIEW_SCHEMA, "raw_reviews.parquet")


def stream_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-rating review counts kept up to date over a review stream."""
    work = scratch_dir(spark, "stream_counts")
    _await(stream.stream_rating_counts(_review_stream(spark, root), f"{work}/table",
                                       f"{work}/checkpoint"))
    return keyed_table.read_current(spark, f"{work}/table", ["overall"]).select("overall", "n")


def stream_product_averages(spark: SparkSession, root: str) -> DataFrame:
    """Product means and counts upserted as reviews stream in."""
    work = scratch_dir(spark, "stream_averages")
    _await(stream.stream_product_averages(_review_stream(spark, root), f"{work}/table",
                                          f"{work}/checkpoint"))
    return keyed_table.read_current(spark, f"{work}/table", ["asin"]).select(
        "asin", "avg_rating", "n_reviews")


def stream_reviewer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer histograms and trust scores upserted as reviews stream in."""
    work = scratch_dir(spark, "stream_reviewers")
    _await(stream.stream_reviewer_scores(_review_stream(spark, root), f"{work}/table",
                                         f"{work}/checkpoint"))
    return keyed_table.read_current(spark, f"{work}/table", ["reviewer_id"]).select(
        "reviewer_id", "score", "units", "c1", "c2", "c3", "c4", "c5", "n_reviews")


def stream_product_scores(spark: SparkSession, root: str) -> DataFrame:
    """Trust-weighted product ratings revised as reviews stream in."""
    work = scratch_dir(spark, "stream_products")
    _await(stream.stream_product_scores(_review_stream(spark, root), f"{work}/store",
                                        f"{work}/checkpoint"))
    return keyed_table.read_current(spark, f"{work}/store/product_scores", ["asin"]).select(
        "asin", "avg_rating", "weighted_rating", "c1", "c2", "c3", "c4", "c5",
        "w1", "w2", "w3", "w4", "w5", "n_reviews", "total_weight")


def incremental_serving_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Publish from the review table, then merge the newly arrived dump lines (twice).

    The second merge of the same lines changes nothing.
    """
    store = scratch_dir(spark, "incremental_store")
    publish.publish_from_tables(spark, _reviews(spark, root), _catalog(spark, root), store)
    incremental.merge_review_batch(spark, store, f"{root}/review_lines.parquet")
    return incremental.merge_review_batch(spark, store, f"{root}/review_lines.parquet")


def compact_serving_store(spark: SparkSession, root: str) -> DataFrame:
    """Publish, merge the newly arrived dump lines, then fold the merge into a new generation."""
    store = scratch_dir(spark, "compacted_store")
    publish.publish_from_tables(spark, _reviews(spark, root), _catalog(spark, root), store)
    incremental.merge_review_batch(spark, store, f"{root}/review_lines.parquet")
    return incremental.compact_store(spark, store)
