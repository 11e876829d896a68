"""Brand and category breakdowns of the rating shift under trust weighting.

The catalog's category list is fanned out only after the join with product
scores, so the join carries one row per catalog row rather than one per
category name. Brands and names compare exactly: case, white space and
accents matter, '' is its own brand and a null brand is one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.ordering import with_position


def first_rank_per_category(sales_rank: Column) -> Column:
    """map<string,int> from a list of (category, rank), keeping a category's first rank.

    A null list stays null and an empty list gives an empty map. Entries
    without a category are dropped, since a map key cannot be null.
    """
    kept = F.filter(
        sales_rank,
        lambda x, i: x["category"].isNotNull()
        & ~F.exists(F.slice(sales_rank, F.lit(1), i),
                    lambda y: y["category"].eqNullSafe(x["category"])))
    return F.map_from_entries(F.transform(
        kept, lambda x: F.struct(x["category"].alias("key"), x["rank"].cast("int").alias("value"))))


def primary_path(categories: Column | str = "categories") -> Column:
    """First category path: null for a null or empty list, [] for [[]]."""
    col = F.col(categories) if isinstance(categories, str) else categories
    return F.get(col, 0)


def primary_category_path(catalog: DataFrame) -> DataFrame:
    """Catalog rows with only the first category path and a map of sales ranks.

    Columns: asin, title, price, sales_rank, brand, categories.
    """
    sales_rank = catalog["sales_rank"]
    if not str(catalog.schema["sales_rank"].dataType).startswith("Map"):
        sales_rank = first_rank_per_category(sales_rank)
    return catalog.select("asin", "title", "price", sales_rank.alias("sales_rank"), "brand",
                          primary_path("categories").alias("categories"))


def _path(catalog: DataFrame) -> Column:
    """The first path, whether the table holds all paths or the first one only."""
    dtype = catalog.schema["categories"].dataType
    nested = hasattr(dtype, "elementType") and hasattr(dtype.elementType, "elementType")
    return primary_path("categories") if nested else F.col("categories")


def explode_categories(catalog: DataFrame) -> DataFrame:
    """One row per name on each product's first category path.

    position is 1 for the top level. Null or empty lists and an empty first
    path give no row; repeated names and repeated catalog rows repeat.
    Columns: asin, position, category.
    """
    return (catalog.select("asin", F.posexplode(_path(catalog)).alias("pos", "category"))
            .select("asin", (F.col("pos") + 1).cast("int").alias("position"), "category"))


def attach_product_scores(catalog: DataFrame, product_scores: DataFrame) -> DataFrame:
    """Catalog rows with their product's plain and weighted ratings.

    Catalog rows without scores and scored products absent from the catalog
    drop out; a product listed twice gives two rows.
    Columns: asin, brand, categories, avg_rating, weighted_rating, n_reviews.
    """
    cat = catalog.select("asin", "brand", _path(catalog).alias("categories"))
    scores = product_scores.select("asin", "avg_rating", "weighted_rating", "n_reviews")
    return cat.join(scores, "asin", "inner").select(
        "asin", "brand", "categories", "avg_rating", "weighted_rating", "n_reviews")


def _inflation(product_scores: DataFrame, min_reviews: int) -> DataFrame:
    return (product_scores.where(F.col("n_reviews") >= min_reviews)
            .select("asin", (F.col("avg_rating") - F.col("weighted_rating")).alias("inflation")))


def _ranked_groups(entries: DataFrame, group: str) -> DataFrame:
    groups = entries.groupBy(group).agg(F.avg("inflation").alias("avg_inflation"),
                                        F.count(F.lit(1)).alias("n_products"))
    ranked = with_position(groups, [F.col("n_products").asc(), F.col(group).asc_nulls_last()])
    return ranked.select(group, "avg_inflation", "n_products", "position")


def brand_shift(catalog: DataFrame, product_scores: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Each brand's mean inflation over its products with enough reviews.

    A (brand, asin) pair counts once however often the catalog lists it;
    zero-weight products count with inflation equal to their avg_rating.
    position orders groups by n_products, then brand (null last).
    Columns: brand, avg_inflation, n_products, position.
    """
    pairs = catalog.select("brand", "asin").distinct()
    entries = pairs.join(_inflation(product_scores, min_reviews), "asin", "inner")
    return _ranked_groups(entries, "brand")


def category_shift(catalog: DataFrame, product_scores: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Each category name's mean inflation, a product counting at every level.

    Catalog rows equal in asin and categories count once; each element of the
    path is one entry, equal names at any level or under any top level merge.
    Columns: category, avg_inflation, n_products, position.
    """
    rows = (catalog.select("asin", "categories").distinct()
            .select("asin", _path(catalog).alias("path")))
    joined = rows.join(_inflation(product_scores, min_reviews), "asin", "inner")
    entries = joined.select(F.explode("path").alias("category"), "inflation")
    return _ranked_groups(entries, "category")


def category_path_shift(catalog: DataFrame, product_scores: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Mean inflation per whole first category path, top level first.

    Equal names under different top levels stay apart, and a product counts at
    its whole path only. A distinct pair of product and path counts once; rows
    without a path, or with an empty one, give none.
    Columns: category_path, avg_inflation, n_products.
    """
    pairs = (catalog.select("asin", _path(catalog).alias("category_path"))
             .where(F.size("category_path") > 0).distinct())
    return (pairs.join(_inflation(product_scores, min_reviews), "asin")
            .groupBy("category_path").agg(F.avg("inflation").alias("avg_inflation"),
                                          F.count(F.lit(1)).alias("n_products")))


def order_by_support(groups: DataFrame, group: str) -> DataFrame:
    """Groups sorted by ascending product count, ties by name (null last)."""
    return groups.orderBy(F.col("n_products").asc(), F.col(group).asc_nulls_last())


def extreme_groups(groups: DataFrame, group: str, min_products: int = 101, k: int = 15) -> DataFrame:
    """The ``k`` groups with the least and the greatest mean inflation.

    Only groups with n_products >= min_products qualify. Both sides list
    ascending avg_inflation, ties by name (null last), positions 1..k; a group
    can be on both sides when fewer than 2k qualify.
    Columns: side, position, <group>, avg_inflation, n_products.
    """
    qualified = groups.where(F.col("n_products") >= min_products).select(
        group, "avg_inflation", "n_products")
    ascending = [F.col("avg_inflation").asc(), F.col(group).asc_nulls_last()]
    descending = [F.col("avg_inflation").desc(), F.col(group).desc_nulls_first()]
    low = qualified.orderBy(*ascending).limit(k).withColumn("side", F.lit("low"))
    high = qualified.orderBy(*descending).limit(k).withColumn("side", F.lit("high"))
    both = low.unionByName(high)
    # At most 2k rows: a bounded window.
    pos = F.row_number().over(Window.partitionBy("side").orderBy(*ascending))
    return both.select("side", pos.cast("int").alias("position"), group, "avg_inflation",
                       "n_products")


def category_leaders(catalog: DataFrame, product_scores: DataFrame, min_reviews: int = 20,
                     k: int = 10) -> DataFrame:
    """Each category's ``k`` best products by weighted rating, with their place by plain rating.

    A product belongs once to every name on the first path of any of its catalog rows; equal names are
    one category. Ties go by more reviews, then asin. The plain place of a leader is one more than the
    number of products ahead of it, which tasks count before the shuffle, so no
    task holds a whole category. Columns: category, rank, asin, weighted_rating, avg_rating,
    plain_rank, n_reviews.
    """
    scores = product_scores.where(F.col("n_reviews") >= min_reviews).select(
        "asin", "weighted_rating", "avg_rating", "n_reviews")
    listed = explode_categories(catalog.join(scores.select("asin"), "asin", "left_semi"))
    members = listed.select("asin", "category").distinct().join(scores, "asin")
    ties = [F.col("n_reviews").desc(), F.col("asin").asc()]
    order = Window.partitionBy("category").orderBy(F.col("weighted_rating").desc(), *ties)
    plain = F.struct(-F.col("avg_rating"), -F.col("n_reviews"), F.col("asin"))
    # At most k leaders of a category are gathered, in order of rank.
    leaders = (members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
               .groupBy(F.col("category").alias("_category")).agg(F.array_sort(F.collect_list(F.struct(
                   F.col("rank").cast("bigint").alias("rank"), "asin", "weighted_rating", "avg_rating",
                   "n_reviews", plain.alias("plain")))).alias("leaders")))
    met = members.withColumn("_plain", plain).join(
        leaders, members["category"].eqNullSafe(leaders["_category"]))
    ahead = [F.count_if(F.col("_plain") < F.get("leaders", F.lit(i))["plain"]) for i in range(k)]
    return (met.groupBy("category").agg(F.first("leaders").alias("leaders"), F.array(*ahead).alias("ahead"))
            .select("category", F.posexplode("leaders").alias("i", "l"), "ahead")
            .select("category", "l.rank", "l.asin", "l.weighted_rating", "l.avg_rating",
                    (F.get("ahead", F.col("i")) + 1).alias("plain_rank"), "l.n_reviews"))
