"""Reference SQL (DuckDB dialect) for the review dump readers.

Views: ``review_lines`` and ``raw_reviews``. DuckDB's own JSON functions read
the dump lines here, independently of the variant parsing in ``reviews.py``:
a line counts when, trimmed, it is a JSON object, and each field is kept
only when its JSON type fits.
"""

from ratewise.operators.scoring_sql import product_scores_cte_over

_LINE = "trim(line)"
_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_INTEGER = "('BIGINT', 'UBIGINT')"


def _string(key: str) -> str:
    return (f"CASE WHEN json_type({_LINE}, '$.{key}') = 'VARCHAR' "
            f"THEN json_extract_string({_LINE}, '$.{key}') END")


_READABLE = f"json_valid({_LINE}) AND json_type({_LINE}) = 'OBJECT'"

_FIELDS = f"""
  {_string('reviewerID')} AS reviewer_id,
  {_string('asin')} AS asin,
  {_string('reviewerName')} AS reviewer_name,
  CASE WHEN json_type({_LINE}, '$.helpful') = 'ARRAY'
       THEN TRY_CAST(json_extract({_LINE}, '$.helpful') AS INTEGER[]) END AS helpful,
  {_string('reviewText')} AS review_text,
  CASE WHEN json_type({_LINE}, '$.overall') IN {_NUMBER}
       THEN CAST(json_extract({_LINE}, '$.overall') AS FLOAT) END AS overall,
  {_string('summary')} AS summary,
  CASE WHEN json_type({_LINE}, '$.unixReviewTime') IN {_INTEGER}
       THEN CAST(json_extract({_LINE}, '$.unixReviewTime') AS BIGINT) END AS unix_review_time,
  {_string('reviewTime')} AS review_time"""

READ_REVIEWS_SQL = f"""
SELECT line_id, {_FIELDS}
FROM review_lines WHERE {_READABLE}
"""

INGEST_REVIEWS_SQL = f"""
WITH r AS ({READ_REVIEWS_SQL})
SELECT line_id, reviewer_id, asin, reviewer_name, helpful[1] AS helpful_yes,
       helpful[2] AS helpful_total, review_text, overall, summary, unix_review_time, review_time
FROM r
"""

RATING_COUNTS_FROM_JSON_SQL = f"""
SELECT CASE WHEN json_type({_LINE}, '$.overall') IN {_NUMBER}
            THEN CAST(json_extract({_LINE}, '$.overall') AS DOUBLE) END AS overall,
       count(*) AS n
FROM review_lines WHERE {_READABLE}
GROUP BY 1
"""

SPLIT_HELPFUL_VOTES_SQL = """
SELECT reviewer_id, asin, reviewer_name, helpful[1] AS helpful_yes, helpful[2] AS helpful_total,
       review_text, overall, summary, unix_review_time, review_time
FROM raw_reviews
"""

SEGMENT_REVIEWS_SQL = """
SELECT reviewer_id, asin, reviewer_name, helpful, review_text, overall, summary,
       unix_review_time, review_time
FROM raw_reviews
"""

# Reviews after merging the dump lines into the review table, as the
# incremental merge sees them (reviewer, product and rating are all it needs).
_MERGED_REVIEWS = f"""merged AS (
  SELECT reviewer_id, asin, overall FROM raw_reviews
  UNION ALL
  SELECT reviewer_id, asin, overall FROM ({READ_REVIEWS_SQL})
)"""


INCREMENTAL_SERVING_UPSERT_SQL = f"""
WITH {_MERGED_REVIEWS},
{product_scores_cte_over('merged')}
SELECT asin, avg_rating, weighted_rating, n_reviews FROM ps
WHERE asin IN (SELECT asin FROM catalog)
"""

COMPACT_SERVING_STORE_SQL = f"""
WITH {_MERGED_REVIEWS},
{product_scores_cte_over('merged')},
sp AS (SELECT DISTINCT c.asin FROM catalog c JOIN ps ON c.asin = ps.asin)
SELECT 'serving_reviews' AS "table", CAST(count(*) AS BIGINT) AS n_rows
FROM merged m JOIN rs ON m.reviewer_id IS NOT DISTINCT FROM rs.reviewer_id
UNION ALL SELECT 'serving_reviewers', CAST(count(*) AS BIGINT) FROM rs
UNION ALL SELECT 'serving_products', CAST(count(*) AS BIGINT) FROM sp
"""
