"""Reference SQL (DuckDB dialect) for the breakdown operators.

Views: ``raw_reviews`` and ``catalog`` (categories hold all paths; the first
path is ``categories[1]``).
"""

from ratewise.operators.scoring_sql import PRODUCT_SCORES_CTE

EXPLODE_CATEGORIES_SQL = """
SELECT asin, CAST(u.pos AS INTEGER) AS position, u.category
FROM catalog,
     LATERAL (SELECT unnest(categories[1]) AS category,
                     generate_subscripts(categories[1], 1) AS pos) u
"""

ATTACH_PRODUCT_SCORES_SQL = f"""
WITH {PRODUCT_SCORES_CTE}
SELECT c.asin, c.brand, c.categories[1] AS categories, ps.avg_rating, ps.weighted_rating, ps.n_reviews
FROM catalog c JOIN ps ON c.asin = ps.asin
"""

_INFLATION_CTE = f"""{PRODUCT_SCORES_CTE},
s AS (SELECT asin, avg_rating - weighted_rating AS inflation FROM ps WHERE n_reviews >= 5)"""

BRAND_BREAKDOWN_SQL = f"""
WITH {_INFLATION_CTE},
b AS (SELECT DISTINCT brand, asin FROM catalog),
g AS (SELECT brand, avg(inflation) AS avg_inflation, count(*) AS n_products
      FROM b JOIN s ON b.asin = s.asin GROUP BY brand)
SELECT brand, avg_inflation, n_products,
       row_number() OVER (ORDER BY n_products, brand ASC NULLS LAST) AS position
FROM g
"""

CATEGORY_BREAKDOWN_SQL = f"""
WITH {_INFLATION_CTE},
r AS (SELECT asin, categories[1] AS path FROM (SELECT DISTINCT asin, categories FROM catalog)),
e AS (SELECT unnest(r.path) AS category, s.inflation FROM r JOIN s ON r.asin = s.asin),
g AS (SELECT category, avg(inflation) AS avg_inflation, count(*) AS n_products FROM e GROUP BY category)
SELECT category, avg_inflation, n_products,
       row_number() OVER (ORDER BY n_products, category ASC NULLS LAST) AS position
FROM g
"""

CATEGORY_PATH_BREAKDOWN_SQL = f"""
WITH {_INFLATION_CTE},
r AS (SELECT DISTINCT asin, categories[1] AS category_path FROM catalog WHERE len(categories[1]) > 0)
SELECT category_path, avg(inflation) AS avg_inflation, count(*) AS n_products
FROM r JOIN s ON r.asin = s.asin GROUP BY category_path
"""


def _extremes(breakdown_sql: str, group: str, min_products: int, k: int) -> str:
    return f"""
WITH g AS ({breakdown_sql}),
q AS (SELECT * FROM g WHERE n_products >= {min_products}),
r AS (SELECT *, row_number() OVER (ORDER BY avg_inflation, {group} ASC NULLS LAST) AS up,
                row_number() OVER (ORDER BY avg_inflation DESC, {group} DESC NULLS FIRST) AS down
      FROM q),
low AS (SELECT 'low' AS side, up AS p, {group}, avg_inflation, n_products FROM r WHERE up <= {k}),
high AS (SELECT 'high' AS side, down AS p, {group}, avg_inflation, n_products FROM r WHERE down <= {k})
SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY avg_inflation, {group} ASC NULLS LAST) AS INTEGER)
       AS position, {group}, avg_inflation, n_products
FROM (SELECT * FROM low UNION ALL SELECT * FROM high)
"""


BRAND_EXTREMES_SQL = _extremes(BRAND_BREAKDOWN_SQL, "brand", 101, 15)
CATEGORY_EXTREMES_SQL = _extremes(CATEGORY_BREAKDOWN_SQL, "category", 101, 15)
