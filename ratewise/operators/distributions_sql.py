"""Reference SQL (DuckDB dialect) for the distribution and shift operators.

Views: ``raw_reviews``. Product scores come from the scoring CTE ``ps``.
"""

from ratewise.operators.scoring_sql import NORMAL_SCORES_CTE, PRODUCT_SCORES_CTE

RATING_COUNTS_SQL = """
SELECT overall, count(*) AS n FROM raw_reviews GROUP BY overall
"""

RATING_SUMMARY_SQL = """
WITH c AS (SELECT overall, count(*) AS n FROM raw_reviews WHERE overall IS NOT NULL GROUP BY overall),
t AS (SELECT sum(n) AS total, sum(CAST(overall AS DOUBLE) * n) AS w FROM c)
SELECT overall, n, n / CAST(t.total AS DOUBLE) AS share, CAST(t.total AS BIGINT) AS total,
       t.w / CAST(t.total AS DOUBLE) AS mean
FROM c, t
"""

PRODUCT_AVERAGES_SQL = """
SELECT asin, avg(CAST(overall AS DOUBLE)) AS avg_rating, count(*) AS n_reviews
FROM raw_reviews GROUP BY asin
"""

# Half-star bin of x: [1, 1.25) -> 1.0, [v - 0.25, v + 0.25) -> v, [4.75, 5.25] -> 5.0.
def _bin(x: str) -> str:
    return (f"CASE WHEN {x} >= 1 AND {x} < 1.25e0 THEN 1.0e0 "
            f"WHEN {x} >= 4.75e0 AND {x} <= 5.25e0 THEN 5.0e0 "
            f"WHEN {x} >= 1.25e0 AND {x} < 4.75e0 THEN 1.5e0 + 0.5e0 * floor(({x} - 1.25e0) / 0.5e0) END")


NINE_BINS = "(SELECT 1.0e0 + 0.5e0 * i AS stars FROM range(9) t(i))"

HALF_STAR_DISTRIBUTION_SQL = f"""
WITH pa AS ({PRODUCT_AVERAGES_SQL}),
c AS (SELECT {_bin('avg_rating')} AS stars, count(*) AS n FROM pa GROUP BY 1),
j AS (SELECT b.stars, CAST(coalesce(c.n, 0) AS BIGINT) AS n_products
      FROM {NINE_BINS} b LEFT JOIN c ON b.stars = c.stars)
SELECT stars, n_products, n_products / nullif(CAST(sum(n_products) OVER () AS DOUBLE), 0) AS share
FROM j
"""

SHARE_AT_OR_ABOVE_SQL = f"""
WITH d AS ({HALF_STAR_DISTRIBUTION_SQL})
SELECT a.stars, CAST(sum(b.n_products) AS BIGINT) AS n_at_or_above,
       sum(b.n_products) / nullif(CAST((SELECT sum(n_products) FROM d) AS DOUBLE), 0) AS share
FROM d a JOIN d b ON b.stars >= a.stars GROUP BY a.stars
"""

HALF_STAR_COMPARISON_SQL = f"""
WITH {PRODUCT_SCORES_CTE},
p AS (SELECT {_bin('avg_rating')} AS stars, count(*) AS n FROM ps GROUP BY 1),
w AS (SELECT {_bin('weighted_rating')} AS stars, count(*) AS n FROM ps GROUP BY 1)
SELECT b.stars, CAST(coalesce(p.n, 0) AS BIGINT) AS n_plain, CAST(coalesce(w.n, 0) AS BIGINT) AS n_weighted
FROM {NINE_BINS} b LEFT JOIN p ON p.stars = b.stars LEFT JOIN w ON w.stars = b.stars
"""


def _equal_width(values_sql: str, bins: int, series: bool) -> str:
    key = "series, " if series else ""
    join_key = "USING (series)" if series else "ON TRUE"
    return f"""
WITH v AS ({values_sql}),
s0 AS (SELECT {key}min(value) AS lo0, max(value) AS hi0 FROM v {'GROUP BY series' if series else ''}),
s AS (SELECT {key}CASE WHEN lo0 = hi0 THEN lo0 - 0.5e0 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5e0 ELSE hi0 END AS hi FROM s0 WHERE lo0 IS NOT NULL),
sw AS (SELECT {key}lo, (hi - lo) / {bins}e0 AS w FROM s),
b AS (SELECT {key}CAST(least({bins}, 1 + floor((v.value - sw.lo) / sw.w)) AS INTEGER) AS bin, count(*) AS n
      FROM v JOIN sw {join_key} GROUP BY ALL),
g AS (SELECT {key}lo, w, CAST(r.range AS INTEGER) AS bin FROM sw, range(1, {bins + 1}) r)
SELECT {'g.series, ' if series else ''}g.bin, g.lo + (g.bin - 1) * g.w AS lower, g.lo + g.bin * g.w AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_products
FROM g LEFT JOIN b ON g.bin = b.bin {'AND g.series = b.series' if series else ''}
"""


SCORE_CHANGE_HISTOGRAM_SQL = _equal_width(
    f"WITH {PRODUCT_SCORES_CTE} SELECT weighted_rating - avg_rating AS value FROM ps", 100, False)

RATING_SERIES_HISTOGRAM_SQL = _equal_width(
    f"WITH {PRODUCT_SCORES_CTE} SELECT 'plain' AS series, avg_rating AS value FROM ps "
    "UNION ALL SELECT 'weighted', weighted_rating FROM ps", 25, True)

PRODUCT_HISTOGRAM_SHARES_SQL = f"""
WITH {PRODUCT_SCORES_CTE},
l AS (
  SELECT asin, s.star,
         CASE s.star WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 ELSE c5 END AS c,
         CASE s.star WHEN 1 THEN w1 WHEN 2 THEN w2 WHEN 3 THEN w3 WHEN 4 THEN w4 ELSE w5 END AS w,
         n_reviews, total_weight
  FROM ps, (SELECT CAST(range AS INTEGER) AS star FROM range(1, 6)) s
)
SELECT asin, star, c / nullif(CAST(n_reviews AS DOUBLE), 0) AS plain_share,
       w / nullif(CAST(total_weight AS DOUBLE), 0) AS weighted_share
FROM l
"""

REVIEWER_HISTOGRAM_SHARES_SQL = """
WITH r AS (
  SELECT reviewer_id, CAST(floor(overall) AS INTEGER) AS star FROM raw_reviews
  WHERE floor(overall) BETWEEN 1 AND 5
),
n AS (SELECT reviewer_id, count(*) AS n FROM r GROUP BY reviewer_id),
c AS (SELECT reviewer_id, star, count(*) AS c FROM r GROUP BY reviewer_id, star)
SELECT n.reviewer_id, s.star, coalesce(c.c, 0) / CAST(n.n AS DOUBLE) AS share
FROM n CROSS JOIN (SELECT CAST(range AS INTEGER) AS star FROM range(1, 6)) s
LEFT JOIN c ON c.reviewer_id IS NOT DISTINCT FROM n.reviewer_id AND c.star = s.star
"""

SCORE_SHIFT_SQL = f"""
WITH {PRODUCT_SCORES_CTE}
SELECT asin, avg_rating, weighted_rating, avg_rating - weighted_rating AS inflation,
       weighted_rating - avg_rating AS change, n_reviews
FROM ps
"""

PRODUCTS_WITH_MIN_REVIEWS_SQL = f"""
WITH {PRODUCT_SCORES_CTE}
SELECT asin, avg_rating, weighted_rating, n_reviews, total_weight FROM ps WHERE n_reviews >= 5
"""

LARGEST_RATING_DROPS_SQL = f"""
WITH {PRODUCT_SCORES_CTE}
SELECT row_number() OVER (ORDER BY avg_rating - weighted_rating DESC, asin ASC NULLS LAST) AS rank,
       asin, avg_rating, weighted_rating, avg_rating - weighted_rating AS inflation,
       n_reviews, total_weight
FROM ps WHERE n_reviews >= 5
"""

ZERO_WEIGHT_PRODUCTS_SQL = f"""
WITH {PRODUCT_SCORES_CTE},
pairs AS (SELECT DISTINCT asin, reviewer_id FROM star_rows),
nr AS (SELECT asin, count(*) AS n_reviewers FROM pairs GROUP BY asin)
SELECT ps.asin, ps.avg_rating, ps.n_reviews, CAST(nr.n_reviewers AS BIGINT) AS n_reviewers
FROM ps JOIN nr ON ps.asin IS NOT DISTINCT FROM nr.asin
WHERE ps.total_weight = 0
"""

REVIEWER_WEIGHT_DISTRIBUTION_SQL = f"""
WITH {NORMAL_SCORES_CTE},
c AS (SELECT units, count(*) AS r, sum(n_reviews) AS n FROM rs GROUP BY units),
g AS (SELECT range AS units FROM range(0, 101))
SELECT g.units, CAST(coalesce(c.r, 0) AS BIGINT) AS n_reviewers,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_reviews,
       coalesce(c.n, 0) / nullif(CAST(sum(coalesce(c.n, 0)) OVER () AS DOUBLE), 0) AS share_of_reviews
FROM g LEFT JOIN c ON c.units = g.units
"""
