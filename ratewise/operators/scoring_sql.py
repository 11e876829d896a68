"""Reference SQL (DuckDB dialect) for the scoring operators.

Each constant states, over a view named ``raw_reviews``, what the operator of
the same name in ``scoring.py`` returns. The tests run both and compare. Double
literals carry an exponent (``0.07e0``) because a bare ``0.07`` is DECIMAL.
"""

# Valid-star rows: star = floor(overall) when it is 1 to 5.
STAR_ROWS_CTE = """
star_rows AS (
  SELECT reviewer_id, asin, CAST(floor(overall) AS INTEGER) AS star
  FROM raw_reviews
  WHERE overall IS NOT NULL AND floor(overall) BETWEEN 1 AND 5
)"""

# Reviewer histograms over star_rows.
HISTOGRAMS_CTE = STAR_ROWS_CTE + """,
hist AS (
  SELECT reviewer_id,
         count(*) FILTER (WHERE star = 1) AS c1,
         count(*) FILTER (WHERE star = 2) AS c2,
         count(*) FILTER (WHERE star = 3) AS c3,
         count(*) FILTER (WHERE star = 4) AS c4,
         count(*) FILTER (WHERE star = 5) AS c5,
         count(*) AS n_reviews
  FROM star_rows GROUP BY reviewer_id
)"""

_N = "CAST(n_reviews AS DOUBLE)"


def _kept(share: str, c: str) -> str:
    return (f"CASE WHEN CAST({c} AS DOUBLE) < {share} * {_N} "
            f"THEN CAST({c} AS DOUBLE) ELSE round({share} * {_N}) END")


NORMAL_BALANCE_EXPR = (
    "greatest((least(("
    + " + ".join(_kept(p, c) for p, c in
                 [("0.07e0", "c1"), ("0.24e0", "c2"), ("0.38e0", "c3"),
                  ("0.24e0", "c4"), ("0.07e0", "c5")])
    + f") / {_N}, 1e0) - 0.07e0) / 0.93e0, 0e0)")

UNIFORM_BALANCE_EXPR = (
    "greatest((least(("
    + " + ".join(f"least(CAST({c} AS DOUBLE), {_N} / 5e0)" for c in ["c1", "c2", "c3", "c4", "c5"])
    + f") / {_N}, 1e0) - 0.2e0) / 0.8e0, 0e0)")

STEPPED_ACTIVITY_EXPR = f"1e0 / (1e0 + exp(floor((10e0 - {_N}) / 5e0)))"
SMOOTH_ACTIVITY_EXPR = f"1e0 / (1e0 + exp((10e0 - {_N}) / 5e0))"

REVIEWER_HISTOGRAMS_SQL = f"""
WITH {HISTOGRAMS_CTE}
SELECT reviewer_id, c1, c2, c3, c4, c5, n_reviews FROM hist
"""

NORMAL_BALANCE_SQL = f"""
WITH {HISTOGRAMS_CTE}
SELECT reviewer_id, n_reviews, {NORMAL_BALANCE_EXPR} AS balance FROM hist
"""

UNIFORM_BALANCE_SQL = f"""
WITH {HISTOGRAMS_CTE}
SELECT reviewer_id, n_reviews, {UNIFORM_BALANCE_EXPR} AS balance FROM hist
"""

ACTIVITY_WEIGHT_SQL = f"""
WITH {HISTOGRAMS_CTE}
SELECT reviewer_id, n_reviews, {STEPPED_ACTIVITY_EXPR} AS activity FROM hist
"""

ACTIVITY_WEIGHT_SMOOTH_SQL = f"""
WITH {HISTOGRAMS_CTE}
SELECT reviewer_id, n_reviews, {SMOOTH_ACTIVITY_EXPR} AS activity FROM hist
"""


def _scores_cte(balance: str, activity: str) -> str:
    return HISTOGRAMS_CTE + f""",
scored AS (
  SELECT reviewer_id, ({balance}) * ({activity}) AS score, c1, c2, c3, c4, c5, n_reviews
  FROM hist
),
rs AS (
  SELECT reviewer_id, score, CAST(floor(score * 100e0) AS BIGINT) AS units,
         c1, c2, c3, c4, c5, n_reviews
  FROM scored
)"""


NORMAL_SCORES_CTE = _scores_cte(NORMAL_BALANCE_EXPR, STEPPED_ACTIVITY_EXPR)
UNIFORM_SCORES_CTE = _scores_cte(UNIFORM_BALANCE_EXPR, STEPPED_ACTIVITY_EXPR)
SMOOTH_SCORES_CTE = _scores_cte(NORMAL_BALANCE_EXPR, SMOOTH_ACTIVITY_EXPR)

REVIEWER_SCORES_SQL = f"""
WITH {NORMAL_SCORES_CTE}
SELECT reviewer_id, score, units, c1, c2, c3, c4, c5, n_reviews FROM rs
"""

REVIEWER_SCORES_UNIFORM_SQL = f"""
WITH {UNIFORM_SCORES_CTE}
SELECT reviewer_id, score, units, c1, c2, c3, c4, c5, n_reviews FROM rs
"""

ATTACH_REVIEWER_SCORES_SQL = f"""
WITH {NORMAL_SCORES_CTE}
SELECT r.reviewer_id, r.asin, r.overall,
       CASE WHEN floor(r.overall) BETWEEN 1 AND 5 THEN CAST(floor(r.overall) AS INTEGER) END AS star,
       rs.score AS reviewer_score, CAST(coalesce(rs.units, 0) AS BIGINT) AS units
FROM raw_reviews r LEFT JOIN rs ON r.reviewer_id IS NOT DISTINCT FROM rs.reviewer_id
"""

# Product histograms and ratings over a reviewer score CTE named rs.
_PRODUCT_HIST_CTE = """,
weighted AS (
  SELECT s.asin, s.star, coalesce(rs.units, 0) AS units
  FROM star_rows s LEFT JOIN rs ON s.reviewer_id IS NOT DISTINCT FROM rs.reviewer_id
),
ph AS (
  SELECT asin,
         count(*) FILTER (WHERE star = 1) AS c1, count(*) FILTER (WHERE star = 2) AS c2,
         count(*) FILTER (WHERE star = 3) AS c3, count(*) FILTER (WHERE star = 4) AS c4,
         count(*) FILTER (WHERE star = 5) AS c5,
         CAST(coalesce(sum(units) FILTER (WHERE star = 1), 0) AS BIGINT) AS w1,
         CAST(coalesce(sum(units) FILTER (WHERE star = 2), 0) AS BIGINT) AS w2,
         CAST(coalesce(sum(units) FILTER (WHERE star = 3), 0) AS BIGINT) AS w3,
         CAST(coalesce(sum(units) FILTER (WHERE star = 4), 0) AS BIGINT) AS w4,
         CAST(coalesce(sum(units) FILTER (WHERE star = 5), 0) AS BIGINT) AS w5
  FROM weighted GROUP BY asin
),
ps AS (
  SELECT asin,
         CAST(c1 + 2 * c2 + 3 * c3 + 4 * c4 + 5 * c5 AS DOUBLE)
           / CAST(c1 + c2 + c3 + c4 + c5 AS DOUBLE) AS avg_rating,
         CASE WHEN w1 + w2 + w3 + w4 + w5 = 0 THEN 0e0
              ELSE CAST(w1 + 2 * w2 + 3 * w3 + 4 * w4 + 5 * w5 AS DOUBLE)
                   / CAST(w1 + w2 + w3 + w4 + w5 AS DOUBLE) END AS weighted_rating,
         c1, c2, c3, c4, c5, w1, w2, w3, w4, w5,
         CAST(c1 + c2 + c3 + c4 + c5 AS BIGINT) AS n_reviews,
         CAST(w1 + w2 + w3 + w4 + w5 AS BIGINT) AS total_weight
  FROM ph
)"""

PRODUCT_SCORES_CTE = NORMAL_SCORES_CTE + _PRODUCT_HIST_CTE
PRODUCT_SCORES_UNIFORM_CTE = UNIFORM_SCORES_CTE + _PRODUCT_HIST_CTE
PRODUCT_SCORES_SMOOTH_CTE = SMOOTH_SCORES_CTE + _PRODUCT_HIST_CTE

_PS_COLUMNS = ("asin, avg_rating, weighted_rating, c1, c2, c3, c4, c5, "
               "w1, w2, w3, w4, w5, n_reviews, total_weight")

PRODUCT_HISTOGRAMS_SQL = f"""
WITH {PRODUCT_SCORES_CTE}
SELECT asin, c1, c2, c3, c4, c5, w1, w2, w3, w4, w5, n_reviews, total_weight FROM ps
"""

PRODUCT_SCORES_SQL = f"WITH {PRODUCT_SCORES_CTE}\nSELECT {_PS_COLUMNS} FROM ps\n"
PRODUCT_SCORES_UNIFORM_SQL = f"WITH {PRODUCT_SCORES_UNIFORM_CTE}\nSELECT {_PS_COLUMNS} FROM ps\n"
PRODUCT_SCORES_SMOOTH_SQL = f"WITH {PRODUCT_SCORES_SMOOTH_CTE}\nSELECT {_PS_COLUMNS} FROM ps\n"

SCORING_MODEL_COMPARISON_SQL = f"""
WITH normal AS ({PRODUCT_SCORES_SQL}),
uniform AS ({PRODUCT_SCORES_UNIFORM_SQL})
SELECT n.asin, n.avg_rating, n.n_reviews, n.weighted_rating AS normal_rating,
       u.weighted_rating AS uniform_rating, u.weighted_rating - n.weighted_rating AS difference
FROM normal n JOIN uniform u ON n.asin IS NOT DISTINCT FROM u.asin
"""


def product_scores_cte_over(source: str) -> str:
    """``PRODUCT_SCORES_CTE`` reading the reviews from view or CTE ``source``."""
    return PRODUCT_SCORES_CTE.replace("  FROM raw_reviews\n", f"  FROM {source}\n", 1)
