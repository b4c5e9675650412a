"""Results of the chain queries as DuckDB SQL over the input tables."""

from shelflake.plans import expected_sql as E

UNDO_LAST_LOAD_SQL = f"""WITH {E.BRONZE_CTE.replace('FROM landed_rows', 'FROM landed_rows WHERE source_file < (SELECT max(source_file) FROM landed_rows)')},
{E.SILVER_CTE}, {E.GOLD_CTE}
SELECT * FROM gold WHERE Scrape_Date = (SELECT max(Scrape_Date) FROM gold)"""

# The mark before a run is the newest date that silver keeps from the files of all earlier months.
MONTHLY_SCHEDULE_REPLAY_SQL = f"""WITH
arrivals AS (
  SELECT path, min(CAST(date_trunc('month', modified_at) AS DATE)) AS month
  FROM landing_files WHERE NOT is_dir AND path LIKE '%.csv' GROUP BY path
),
{E.BRONZE_CTE.replace('SELECT ' + E._RAW + ', scrape_date FROM (', 'SELECT * FROM (')},
arrived AS (
  SELECT month, scrape_date, {E._nz('Title')} IS NOT NULL AND coalesce(p, m) IS NOT NULL AS priced
  FROM (SELECT *, {E._money('pr')} AS p, {E._money('mr')} AS m
        FROM (SELECT *, {E._nz('Price_After_Discount')} AS pr, {E._nz('MRP')} AS mr FROM bronze))
  JOIN arrivals ON path = source_file
),
months AS (SELECT month, count(*) AS files FROM arrivals GROUP BY month),
marks AS (
  SELECT a.month, a.files,
    coalesce((SELECT max(scrape_date) FROM arrived r WHERE priced AND r.month < a.month), DATE '1970-01-01') AS before,
    coalesce((SELECT max(scrape_date) FROM arrived r WHERE priced AND r.month <= a.month), DATE '1970-01-01') AS mark
  FROM months a
)
SELECT k.month, any_value(files) AS files, count(r.scrape_date) AS bronze_rows,
       count(*) FILTER (WHERE priced AND scrape_date > before) AS mart_rows,
       count(*) FILTER (WHERE priced AND scrape_date <= before) AS skipped, any_value(mark) AS mark
FROM marks k LEFT JOIN arrived r ON r.month = k.month GROUP BY k.month"""
