"""Reference SQL (DuckDB dialect) for reading tuple text back.

A lossless round trip gives back the columns of the tables that were
written, so each statement is the source table restricted to those columns.
"""

from ratewise.operators.breakdowns_sql import BRAND_BREAKDOWN_SQL
from ratewise.operators.scoring_sql import PRODUCT_SCORES_CTE, REVIEWER_SCORES_SQL

IMPORT_PRODUCT_SCORES_TEXT_SQL = f"""
WITH {PRODUCT_SCORES_CTE}
SELECT asin, avg_rating, weighted_rating, c1, c2, c3, c4, c5, w1, w2, w3, w4, w5, n_reviews FROM ps
"""

IMPORT_REVIEWER_SCORES_TEXT_SQL = f"""
WITH rs AS ({REVIEWER_SCORES_SQL})
SELECT reviewer_id, score, c1, c2, c3, c4, c5 FROM rs
"""

IMPORT_GROUP_SHIFT_TEXT_SQL = f"""
WITH g AS ({BRAND_BREAKDOWN_SQL})
SELECT brand, avg_inflation, n_products FROM g
"""
