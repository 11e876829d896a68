"""Reference SQL (DuckDB dialect) for the crawl-item sums. View: ``crawl_items``."""

_STAR_SUMS = """
WITH s AS (SELECT CAST(range AS INTEGER) AS star FROM range(1, 6)),
v AS (
  SELECT s.star,
         CAST(list_filter(c.total, lambda x: trim(x.star) = CAST(s.star AS VARCHAR))[1].count AS BIGINT) AS t,
         CAST(list_filter(c.helpful, lambda x: trim(x.star) = CAST(s.star AS VARCHAR))[1].count AS BIGINT) AS h
  FROM crawl_items c, s
),
sums AS (
  SELECT s.star, CAST(coalesce(sum(v.t), 0) AS BIGINT) AS total,
         CAST(coalesce(sum(v.h), 0) AS BIGINT) AS highlighted
  FROM s LEFT JOIN v ON v.star = s.star GROUP BY s.star
)"""

CRAWL_STAR_TOTALS_SQL = f"""
{_STAR_SUMS}
SELECT star, total, highlighted FROM sums
"""

HIGHLIGHT_BIAS_SQL = f"""
{_STAR_SUMS}
SELECT star, total, highlighted,
       total / nullif(CAST(sum(total) OVER () AS DOUBLE), 0) AS total_share,
       highlighted / nullif(CAST(sum(highlighted) OVER () AS DOUBLE), 0) AS highlighted_share
FROM sums
"""
