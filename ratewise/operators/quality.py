"""Validity reports of the review and catalog tables, and repeated rows.

Row checks are one global aggregate (partial per task, one tiny final merge).
The repeated-row check groups on all nine columns, and the unknown-product
check joins per-product row counts, not rows, with the catalog's codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.sources.reviews import REVIEW_COLUMNS


def _as_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (check, n_rows) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("n_rows"))
                      for n in names])
    return one_row.select(F.explode(pairs).alias("p")).select("p.check", "p.n_rows")


def copy_groups(df: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of rows equal in ``columns`` (null equal to null) with two or more members.

    Exact grouping on whole review rows would shuffle every row, texts
    included, since unique rows do not combine map-side. So rows are first
    grouped by a 64-bit hash of their values, which moves only the hashes; rows
    whose hash occurs again, a superset of all copies, go on to the exact
    grouping. Columns: ``columns``, copies.
    """
    exact = F.count(F.lit(1)).alias("copies")
    if len(columns) == 1:
        return df.groupBy(*columns).agg(exact).where(F.col("copies") >= 2)
    hashed = df.select(*columns, F.xxhash64(*columns).alias("_h"))
    again = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1).select("_h"))
    return (hashed.join(again, "_h", "left_semi")
            .groupBy(*columns).agg(exact).where(F.col("copies") >= 2))


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of review rows equal in all nine columns, with their size.

    Null equals null and helpful compares element by element. Only groups of
    two or more appear. Columns: the nine review columns, copies.
    """
    return copy_groups(reviews, REVIEW_COLUMNS)


def _extra_copies(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    grouped = copy_groups(df, keys)
    return grouped.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias(name))


def review_quality_report(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Review rows failing each of eight checks; every check is listed.

    Columns: check, n_rows.
    """
    overall = F.col("overall")
    star = F.floor(overall)
    helpful = F.col("helpful")
    row_checks = reviews.agg(
        F.count_if(F.col("reviewer_id").isNull()).alias("null_reviewer_id"),
        F.count_if(F.col("asin").isNull()).alias("null_asin"),
        F.count_if(overall.isNull() | ~star.between(1, 5)).alias("invalid_star"),
        F.count_if(overall.isNotNull() & (overall != star)).alias("fractional_rating"),
        F.count_if(helpful.isNull() | (F.size(helpful) != 2)).alias("bad_helpful"),
        F.count_if((F.size(helpful) == 2) & (F.get(helpful, 0) > F.get(helpful, 1)))
         .alias("votes_exceed_total"))
    per_product = (reviews.where(F.col("asin").isNotNull())
                   .groupBy("asin").agg(F.count(F.lit(1)).alias("_n")))
    known = catalog.select("asin").where(F.col("asin").isNotNull()).distinct()
    unknown = (per_product.join(known, "asin", "left_anti")
               .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("unknown_asin")))
    repeated = _extra_copies(reviews, REVIEW_COLUMNS, "repeated_row")
    return (_as_rows(row_checks, ["null_reviewer_id", "null_asin", "invalid_star",
                                  "fractional_rating", "bad_helpful", "votes_exceed_total"])
            .unionByName(_as_rows(unknown, ["unknown_asin"]))
            .unionByName(_as_rows(repeated, ["repeated_row"])))


def catalog_quality_report(catalog: DataFrame) -> DataFrame:
    """Catalog rows failing each of seven checks; every check is listed.

    Nothing is trimmed or case-folded. Columns: check, n_rows.
    """
    cats = F.col("categories")
    row_checks = catalog.agg(
        F.count_if(F.col("title").isNull() | (F.col("title") == "")).alias("null_title"),
        F.count_if(F.col("brand").isNull() | (F.col("brand") == "")).alias("null_brand"),
        F.count_if(cats.isNull() | (F.size(cats) == 0)).alias("no_categories"),
        F.count_if(F.size(F.get(cats, 0)) == 0).alias("empty_first_path"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("price") == 0).alias("zero_price"))
    repeated = _extra_copies(catalog, ["asin"], "repeated_asin")
    return (_as_rows(row_checks, ["null_title", "null_brand", "no_categories", "empty_first_path",
                                  "null_price", "zero_price"])
            .unionByName(_as_rows(repeated, ["repeated_asin"])))
