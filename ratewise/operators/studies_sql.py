"""Reference SQL (DuckDB dialect) for the studies of trust weighting and the category leaders.

Views: ``raw_reviews``, ``catalog``. Product scores come from the scoring CTE ``ps``.
"""

from ratewise.operators.scoring_sql import NORMAL_SCORES_CTE, PRODUCT_SCORES_CTE

HABITUAL_RATER_CHECK_SQL = f"""
WITH {PRODUCT_SCORES_CTE},
pairs AS (SELECT DISTINCT reviewer_id, asin FROM star_rows),
habits AS (
  SELECT p.asin, (SELECT avg(CAST(s.star AS DOUBLE)) FROM star_rows s
                  WHERE s.reviewer_id IS NOT DISTINCT FROM p.reviewer_id
                    AND s.asin IS DISTINCT FROM p.asin) AS habit
  FROM pairs p),
h AS (SELECT asin, avg(habit) AS habit FROM habits GROUP BY asin),
j AS (SELECT avg_rating - weighted_rating AS inflation, habit
      FROM ps LEFT JOIN h ON ps.asin IS NOT DISTINCT FROM h.asin
      WHERE n_reviews >= 5 AND total_weight > 0)
SELECT d.direction, count(j.inflation) AS n_products, avg(inflation) AS avg_inflation, avg(habit) AS avg_habit
FROM (VALUES ('fell', 1), ('same', 0), ('rose', -1)) d(direction, side)
LEFT JOIN j ON sign(j.inflation) = d.side
GROUP BY d.direction
"""

RATING_FORECAST_TEST_SQL = f"""
WITH raw_reviews AS (SELECT * FROM main.raw_reviews WHERE unix_review_time < 1356998400),
{PRODUCT_SCORES_CTE},
later AS (SELECT asin, avg(floor(overall)) AS later_rating FROM main.raw_reviews
          WHERE unix_review_time >= 1356998400 AND floor(overall) BETWEEN 1 AND 5 GROUP BY asin),
j AS (SELECT ps.*, later_rating FROM ps JOIN later ON ps.asin IS NOT DISTINCT FROM later.asin
      WHERE n_reviews >= 5 AND total_weight > 0)
SELECT 'plain' AS rating, count(*) AS n_products, avg(avg_rating - later_rating) AS mean_error,
       avg(abs(avg_rating - later_rating)) AS mean_absolute_error FROM j
UNION ALL
SELECT 'weighted', count(*), avg(weighted_rating - later_rating),
       avg(abs(weighted_rating - later_rating)) FROM j
"""

_TIES = ("unix_review_time DESC NULLS LAST, reviewer_id NULLS LAST, summary NULLS LAST, "
         "review_text NULLS LAST, star")

HIGHLIGHT_CHOICE_COMPARISON_SQL = f"""
WITH {NORMAL_SCORES_CTE},
r AS (SELECT v.*, CAST(floor(overall) AS INTEGER) AS star, coalesce(helpful[1], 0) AS votes, rs.score
      FROM raw_reviews v LEFT JOIN rs ON v.reviewer_id IS NOT DISTINCT FROM rs.reviewer_id
      WHERE floor(overall) BETWEEN 1 AND 5),
n AS (SELECT star, row_number() OVER (PARTITION BY asin ORDER BY votes DESC, {_TIES}) AS v,
             row_number() OVER (PARTITION BY asin ORDER BY score DESC, {_TIES}) AS t FROM r),
c AS (SELECT s.star, count(n.star) AS total, count(*) FILTER (WHERE v <= 8) AS by_votes,
             count(*) FILTER (WHERE t <= 8) AS by_trust
      FROM (SELECT CAST(i AS INTEGER) AS star FROM range(1, 6) x(i)) s LEFT JOIN n ON n.star = s.star
      GROUP BY s.star)
SELECT star, total, by_votes, by_trust,
       total / nullif(CAST(sum(total) OVER () AS DOUBLE), 0) AS total_share,
       by_votes / nullif(CAST(sum(by_votes) OVER () AS DOUBLE), 0) AS by_votes_share,
       by_trust / nullif(CAST(sum(by_trust) OVER () AS DOUBLE), 0) AS by_trust_share
FROM c
"""

CATEGORY_LEADERS_SQL = f"""
WITH {PRODUCT_SCORES_CTE},
m AS (SELECT DISTINCT asin, unnest(categories[1]) AS category FROM catalog),
n AS (SELECT m.category, ps.asin, weighted_rating, avg_rating, n_reviews,
             row_number() OVER (PARTITION BY category
                                ORDER BY weighted_rating DESC, n_reviews DESC, ps.asin) AS rank,
             row_number() OVER (PARTITION BY category
                                ORDER BY avg_rating DESC, n_reviews DESC, ps.asin) AS plain_rank
      FROM m JOIN ps ON m.asin = ps.asin WHERE n_reviews >= 20)
SELECT category, rank, asin, weighted_rating, avg_rating, plain_rank, n_reviews FROM n WHERE rank <= 10
"""
