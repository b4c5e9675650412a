"""SQL statements (DuckDB dialect) of what the market queries return."""

from __future__ import annotations

from shelflake.plans.expected_sql import BRONZE_CTE, GOLD_CTE, SILVER_CTE, _RAW, _sales, _sales_exact

CATEGORY_REVENUE_BY_MONTH_SQL = f"""
WITH {BRONZE_CTE}, {SILVER_CTE.replace(_sales('bl'), _sales_exact('bl'))},
product AS (
  SELECT Category, Product_Name, CAST(date_trunc('month', scrape_date) AS DATE) AS month,
         max(Bought_Last_Month) AS units, min(Price_After_Discount) AS price
  FROM silver GROUP BY ALL
),
category AS (
  SELECT Category, month, count(*) AS products, coalesce(sum(units), 0) AS units, coalesce(sum(units * price), 0) AS revenue
  FROM product GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) FROM category"""

PRICE_INDEX_BY_CATEGORY_SQL = f"""
WITH RECURSIVE {BRONZE_CTE}, {SILVER_CTE}, {GOLD_CTE},
weekly AS (
  SELECT Product_Category AS c, Product_Name AS p, CAST(date_trunc('week', Scrape_Date) AS DATE) AS w, median(Current_Price) AS price
  FROM gold WHERE Current_Price > 0 GROUP BY ALL
),
weeks AS (SELECT c, w, row_number() OVER (PARTITION BY c ORDER BY w) AS k FROM (SELECT DISTINCT c, w FROM weekly)),
links AS (
  SELECT now.c, now.w, now.k, count(b.price) AS matched,
         median(a.price) FILTER (b.price IS NOT NULL) / median(b.price) AS link
  FROM weeks now
  JOIN weekly a ON a.c IS NOT DISTINCT FROM now.c AND a.w = now.w
  LEFT JOIN weeks before ON before.c IS NOT DISTINCT FROM now.c AND before.k = now.k - 1
  LEFT JOIN weekly b ON b.c IS NOT DISTINCT FROM now.c AND b.w = before.w AND b.p = a.p
  GROUP BY ALL
),
chain AS (
  SELECT c, w, k, matched, link, CAST(100 AS DOUBLE) AS price_index FROM links WHERE k = 1
  UNION ALL
  SELECT l.c, l.w, l.k, l.matched, l.link, chain.price_index * coalesce(l.link, 1)
  FROM chain JOIN links l ON l.c IS NOT DISTINCT FROM chain.c AND l.k = chain.k + 1
)
SELECT c, w, matched, link, price_index FROM chain"""

DISCOUNT_AGAINST_HISTORY_SQL = f"""
WITH {BRONZE_CTE}, {SILVER_CTE}, {GOLD_CTE},
daily AS (
  SELECT Product_Category AS c, Product_Name AS p, Scrape_Date AS d, min(Current_Price) AS price, max(Discount_Percentage) AS claimed
  FROM gold GROUP BY ALL
),
newest AS (SELECT * FROM daily WHERE d = (SELECT max(d) FROM daily)),
earlier AS (
  SELECT c, p, median(price) AS usual, min(price) AS lowest FROM daily WHERE d < (SELECT max(d) FROM daily) GROUP BY ALL
)
SELECT n.c, n.p, n.price, n.claimed, e.usual, e.lowest, (e.usual - n.price) / nullif(e.usual, 0)
FROM newest n JOIN earlier e ON e.c IS NOT DISTINCT FROM n.c AND e.p = n.p"""

_STAMPED = f"SELECT {_RAW}, source_file, scrape_date FROM ("
VALIDATED_REFRESH_SQL = f"""
WITH {BRONZE_CTE.replace(f'SELECT {_RAW}, scrape_date FROM (', _STAMPED)},
{SILVER_CTE.replace('AS TIMESTAMP, scrape_date,', 'AS TIMESTAMP, scrape_date, source_file,').replace('Category, TIMESTAMP, scrape_date,', 'Category, TIMESTAMP, scrape_date, source_file,')},
counts AS (
  SELECT l.source_file AS f, l.n AS landed, coalesce(b.n, 0) AS b, coalesce(s.n, 0) AS s, coalesce(s.good, 0) AS g
  FROM (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT source_file, {_RAW} FROM landed_rows) GROUP BY ALL) l
  LEFT JOIN (SELECT source_file, count(*) AS n FROM bronze GROUP BY ALL) b USING (source_file)
  LEFT JOIN (
    SELECT source_file, count(*) AS n, count(*) FILTER (MRP > 0 AND MRP >= Price_After_Discount) AS good FROM silver GROUP BY ALL
  ) s USING (source_file)
),
gates AS (
  SELECT *, CASE WHEN 100 * b < 95 * landed THEN 'bronze' WHEN b = 0 OR 100 * s < 95 * b THEN 'silver'
                 WHEN s = 0 OR 100 * g < 95 * s THEN 'gold' END AS failed
  FROM counts
)
SELECT f, landed, CASE WHEN failed = 'bronze' THEN 0 ELSE b END,
       CASE WHEN failed IN ('bronze', 'silver') THEN 0 ELSE s END, CASE WHEN failed IS NULL THEN s ELSE 0 END, failed
FROM gates"""
