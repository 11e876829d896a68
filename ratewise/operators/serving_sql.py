"""Reference SQL (DuckDB dialect) for serving tables, lookups and quality reports.

Views: ``raw_reviews``, ``catalog`` and ``lookup_requests``. Queries whose
result holds maps, or a catalog field of a product listed twice (any of its
rows may supply it), are checked by the tests in other ways.
"""

from ratewise.operators.scoring_sql import NORMAL_SCORES_CTE, PRODUCT_SCORES_CTE

_SERVING_REVIEWS = """
SELECT r.reviewer_id, r.asin, r.reviewer_name, r.helpful[1] AS helpful_yes,
       r.helpful[2] AS helpful_total, r.review_text, r.overall, r.summary,
       r.unix_review_time, r.review_time, rs.score AS reviewer_score
FROM raw_reviews r JOIN rs ON r.reviewer_id IS NOT DISTINCT FROM rs.reviewer_id
"""

SERVING_REVIEWS_SQL = f"WITH {NORMAL_SCORES_CTE}\n{_SERVING_REVIEWS}"

_RECENCY = ("unix_review_time DESC NULLS LAST, reviewer_id ASC NULLS LAST, asin ASC NULLS LAST, "
            "summary ASC NULLS LAST, review_text ASC NULLS LAST, "
            # Final tie-breakers among otherwise interchangeable rows.
            "reviewer_name ASC NULLS LAST, overall ASC NULLS LAST, helpful_yes ASC NULLS LAST, "
            "helpful_total ASC NULLS LAST, review_time ASC NULLS LAST")

SERVING_REVIEWS_COLLAPSED_SQL = f"""
WITH {NORMAL_SCORES_CTE}, sr AS ({_SERVING_REVIEWS})
SELECT reviewer_id, asin, reviewer_name, helpful_yes, helpful_total, review_text, overall,
       summary, unix_review_time, review_time, reviewer_score
FROM sr
QUALIFY row_number() OVER (PARTITION BY asin, CAST(reviewer_score AS FLOAT) ORDER BY {_RECENCY}) = 1
"""

TOP_REVIEWS_PER_PRODUCT_SQL = f"""
WITH {NORMAL_SCORES_CTE}, sr AS ({_SERVING_REVIEWS}),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY asin ORDER BY reviewer_score DESC, {_RECENCY})
                 AS INTEGER) AS rank
  FROM sr
)
SELECT asin, rank, reviewer_id, reviewer_name, overall, summary, review_text, reviewer_score,
       unix_review_time
FROM ranked WHERE rank <= 10
"""

_PRODUCT_KEYS = f"""{PRODUCT_SCORES_CTE},
sp AS (SELECT DISTINCT c.asin FROM catalog c JOIN ps ON c.asin = ps.asin)"""

RESOLVE_LOOKUP_REQUESTS_SQL = f"""
WITH {_PRODUCT_KEYS}, sr AS ({_SERVING_REVIEWS}),
pairs AS (SELECT DISTINCT reviewer_id, asin FROM sr)
SELECT q.request_id, q.route,
  CASE q.route
    WHEN 'product' THEN EXISTS (SELECT 1 FROM sp WHERE sp.asin = q.asin)
    WHEN 'search' THEN EXISTS (SELECT 1 FROM sp
                               WHERE sp.asin = regexp_replace(q.asin, '^\\s+|\\s+$', '', 'g'))
    WHEN 'reviewer' THEN EXISTS (SELECT 1 FROM rs WHERE rs.reviewer_id = q.reviewer_id)
    WHEN 'review' THEN EXISTS (SELECT 1 FROM pairs p
                               WHERE p.reviewer_id = q.reviewer_id AND p.asin = q.asin)
    ELSE false END AS found
FROM lookup_requests q
"""

LOOKUP_REVIEWS_SQL = f"""
WITH {NORMAL_SCORES_CTE}, sr AS ({_SERVING_REVIEWS}),
first AS (
  SELECT * FROM sr
  QUALIFY row_number() OVER (PARTITION BY reviewer_id, asin ORDER BY {_RECENCY}) = 1
)
SELECT q.request_id, f.reviewer_id, f.asin, f.overall, f.summary, f.review_text, f.reviewer_score
FROM lookup_requests q JOIN first f ON f.reviewer_id = q.reviewer_id AND f.asin = q.asin
WHERE q.route = 'review'
"""

REPEATED_REVIEWS_SQL = """
SELECT reviewer_id, asin, reviewer_name, helpful, review_text, overall, summary,
       unix_review_time, review_time, count(*) AS copies
FROM raw_reviews
GROUP BY ALL
HAVING count(*) >= 2
"""

REVIEW_QUALITY_REPORT_SQL = """
WITH known AS (SELECT DISTINCT asin FROM catalog)
SELECT 'null_reviewer_id' AS "check", count(*) FILTER (WHERE reviewer_id IS NULL) AS n_rows FROM raw_reviews
UNION ALL SELECT 'null_asin', count(*) FILTER (WHERE asin IS NULL) FROM raw_reviews
UNION ALL SELECT 'invalid_star', count(*) FILTER (WHERE overall IS NULL OR NOT floor(overall) BETWEEN 1 AND 5) FROM raw_reviews
UNION ALL SELECT 'fractional_rating', count(*) FILTER (WHERE overall IS NOT NULL AND overall <> floor(overall)) FROM raw_reviews
UNION ALL SELECT 'bad_helpful', count(*) FILTER (WHERE helpful IS NULL OR len(helpful) <> 2) FROM raw_reviews
UNION ALL SELECT 'votes_exceed_total', count(*) FILTER (WHERE len(helpful) = 2 AND helpful[1] > helpful[2]) FROM raw_reviews
UNION ALL SELECT 'unknown_asin', count(*) FROM raw_reviews r
          WHERE r.asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.asin = r.asin)
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
          FROM (SELECT count(*) AS n FROM raw_reviews
                GROUP BY reviewer_id, asin, reviewer_name, helpful, review_text, overall, summary,
                         unix_review_time, review_time)
"""

CATALOG_QUALITY_REPORT_SQL = """
SELECT 'null_title' AS "check", count(*) FILTER (WHERE title IS NULL OR title = '') AS n_rows FROM catalog
UNION ALL SELECT 'null_brand', count(*) FILTER (WHERE brand IS NULL OR brand = '') FROM catalog
UNION ALL SELECT 'no_categories', count(*) FILTER (WHERE categories IS NULL OR len(categories) = 0) FROM catalog
UNION ALL SELECT 'empty_first_path', count(*) FILTER (WHERE len(categories) > 0 AND len(categories[1]) = 0) FROM catalog
UNION ALL SELECT 'null_price', count(*) FILTER (WHERE price IS NULL) FROM catalog
UNION ALL SELECT 'zero_price', count(*) FILTER (WHERE price = 0) FROM catalog
UNION ALL SELECT 'repeated_asin', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
          FROM (SELECT count(*) AS n FROM catalog GROUP BY asin)
"""

PUBLISH_SERVING_TABLES_SQL = f"""
WITH {_PRODUCT_KEYS}, sr AS ({_SERVING_REVIEWS})
SELECT 'serving_reviews' AS "table", CAST(count(*) AS BIGINT) AS n_rows FROM sr
UNION ALL SELECT 'serving_reviewers', CAST(count(*) AS BIGINT) FROM rs
UNION ALL SELECT 'serving_products', CAST(count(*) AS BIGINT) FROM sp
"""


def _most_requested(route: str, column: str) -> str:
    return f"""(SELECT {column} FROM lookup_requests
   WHERE route = '{route}' AND {column} IS NOT NULL
   GROUP BY {column} ORDER BY count(*) DESC, {column} ASC LIMIT 1)"""


TOP_REVIEWS_SQL = f"""
WITH {NORMAL_SCORES_CTE}, sr AS ({_SERVING_REVIEWS}),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY reviewer_score DESC, {_RECENCY}) AS INTEGER) AS rank
  FROM sr WHERE asin = {_most_requested('product', 'asin')}
)
SELECT rank, reviewer_id, reviewer_name, overall, summary, review_text, reviewer_score
FROM ranked WHERE rank <= 10
"""

REVIEWS_BY_REVIEWER_SQL = f"""
WITH {NORMAL_SCORES_CTE}, sr AS ({_SERVING_REVIEWS}),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY {_RECENCY}) AS INTEGER) AS rank
  FROM sr WHERE reviewer_id = {_most_requested('reviewer', 'reviewer_id')}
)
SELECT rank, asin, overall, summary, review_text, unix_review_time, reviewer_score
FROM ranked WHERE rank <= 10
"""
