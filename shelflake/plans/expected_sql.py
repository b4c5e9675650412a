"""Plain SQL statements (DuckDB dialect) that state what the queries return.

Tests register the input tables as views under their own names, run these
statements, and compare the rows with the Spark queries. The statements are
written independently of the Spark code: regular expressions and CASE
expressions instead of the column helpers.
"""

from __future__ import annotations

from shelflake import settings

_STAMP_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_DECIMAL_RE = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*"
_DICT_RE = r"\{\s*('?[0-9]+'?\s*:\s*'[^']*'(\s*,\s*'?[0-9]+'?\s*:\s*'[^']*')*)?\s*\}"


def _star(k: int, col: str = "Star_Rating_Percentage") -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '{_DICT_RE.replace(chr(39), chr(39) * 2)}') "
        f"THEN nullif(regexp_extract({col}, '[{{,]\\s*''?{k}''?\\s*:\\s*''([^'']*)''', 1), '') END"
    )


def _nz(col: str) -> str:
    return f"nullif({col}, 'null')"


def _reviews(col: str) -> str:
    s = f"replace({col}, ',', '')"
    return (
        f"CASE WHEN {col} IS NULL THEN 0 WHEN regexp_full_match({s}, '{_DECIMAL_RE}') "
        f"THEN TRY_CAST(trunc(CAST({s} AS DOUBLE)) AS INTEGER) END"
    )


def _sales(col: str) -> str:
    k = f"regexp_extract({col}, '([0-9]+(\\.[0-9]+)?)K', 1)"
    d = f"regexp_extract({col}, '([0-9]+)', 1)"
    return (
        f"CASE WHEN {col} IS NULL THEN 0 WHEN {k} <> '' THEN TRY_CAST(floor(CAST({k} AS DOUBLE)) * 1000 AS INTEGER) "
        f"WHEN {d} <> '' THEN TRY_CAST({d} AS INTEGER) END"
    )


def _sales_exact(col: str) -> str:
    low = f"lower({col})"
    n = f"regexp_extract({low}, '^([0-9]+(\\.[0-9]+)?)(k?)', 1)"
    k = f"regexp_extract({low}, '^([0-9]+(\\.[0-9]+)?)(k?)', 3)"
    return (
        f"coalesce(CASE WHEN {n} <> '' THEN TRY_CAST(trunc(CAST({n} AS DOUBLE) * "
        f"CASE WHEN {k} = 'k' THEN 1000 ELSE 1 END) AS INTEGER) END, 0)"
    )


def _rating(col: str, reviews: str) -> str:
    n = f"regexp_extract({col}, '([0-9]+(\\.[0-9]+)?)', 1)"
    return (
        f"CASE WHEN {col} IS NULL AND {reviews} = 0 THEN 0.0 "
        f"WHEN {n} <> '' THEN CAST(round(TRY_CAST({n} AS DECIMAL(38,10)), 1) AS DOUBLE) END"
    )


def _money(col: str) -> str:
    kept = f"regexp_replace({col}, '[^0-9.]', '', 'g')"
    return f"CASE WHEN regexp_full_match({kept}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({kept} AS DOUBLE) END"


def _percent(col: str, reviews: str) -> str:
    s = f"replace({col}, '%', '')"
    return (
        f"CASE WHEN {col} IS NULL AND {reviews} = 0 THEN 0.0 "
        f"WHEN regexp_full_match({s}, '{_DECIMAL_RE}') THEN TRY_CAST({s} AS DOUBLE) END"
    )


def _short(col: str) -> str:
    return f"array_to_string(string_split({col}, ' ')[1:5], ' ')"


_RAW = (
    "Title, Number_of_Reviews, Rating, Bought_Last_Month, Price_After_Discount, MRP, Image_URL, "
    "Star_Rating_Percentage, Category, Product_ID, TIMESTAMP"
)

BRONZE_CTE = f"""
bronze AS (
  SELECT {_RAW}, scrape_date FROM (
    SELECT DISTINCT source_file, {_RAW},
      CASE WHEN regexp_full_match(TIMESTAMP, '{_STAMP_RE}')
           THEN CAST(try_strptime(TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS DATE) END AS scrape_date
    FROM landed_rows
  ) WHERE scrape_date IS NOT NULL
)"""

SILVER_CTE = f"""
stage1 AS (
  SELECT {_nz('Title')} AS Title, {_nz('Number_of_Reviews')} AS nr, {_nz('Rating')} AS rt,
         {_nz('Bought_Last_Month')} AS bl, {_nz('Price_After_Discount')} AS pr, {_nz('MRP')} AS mr,
         {_nz('Image_URL')} AS img, {_nz('Category')} AS Category, {_nz('TIMESTAMP')} AS TIMESTAMP, scrape_date,
         {_nz(_star(5))} AS s5, {_nz(_star(4))} AS s4, {_nz(_star(3))} AS s3,
         {_nz(_star(2))} AS s2, {_nz(_star(1))} AS s1
  FROM bronze
),
stage2 AS (
  SELECT *, {_reviews('nr')} AS reviews, {_money('pr')} AS p, {_money('mr')} AS m
  FROM stage1 WHERE Title IS NOT NULL
),
silver AS (
  SELECT Title, reviews AS Number_of_Reviews, coalesce(img, '{settings.PLACEHOLDER_IMAGE_URL}') AS Image_URL,
         Category, TIMESTAMP, scrape_date,
         {_percent('s5', 'reviews')} AS "5_Star_Percentage", {_percent('s4', 'reviews')} AS "4_Star_Percentage",
         {_percent('s3', 'reviews')} AS "3_Star_Percentage", {_percent('s2', 'reviews')} AS "2_Star_Percentage",
         {_percent('s1', 'reviews')} AS "1_Star_Percentage",
         {_sales('bl')} AS Bought_Last_Month, {_rating('rt', 'reviews')} AS Rating,
         coalesce(p, m) AS Price_After_Discount, coalesce(m, p) AS MRP, {_short('Title')} AS Product_Name
  FROM stage2 WHERE p IS NOT NULL OR m IS NOT NULL
)"""

GOLD_CTE = """
gold AS (
  SELECT Product_Name, MRP, Price_After_Discount AS Current_Price, MRP - Price_After_Discount AS Discount_Amount,
         (MRP - Price_After_Discount) / nullif(MRP, 0) AS Discount_Percentage,
         Bought_Last_Month AS Last_Month_Sales, Number_of_Reviews AS Total_Reviews, Rating AS Avg_Rating,
         "5_Star_Percentage" AS Five_Star_Percentage, "4_Star_Percentage" AS Four_Star_Percentage,
         "3_Star_Percentage" AS Three_Star_Percentage, "2_Star_Percentage" AS Two_Star_Percentage,
         "1_Star_Percentage" AS One_Star_Percentage, Category AS Product_Category, Image_URL AS Image,
         scrape_date AS Scrape_Date
  FROM silver
)"""

MARKS_CTE = """
marks AS (
  SELECT s.stage,
         coalesce(CAST(strptime(trim(m.mark, ' ' || chr(9) || chr(10) || chr(13)), '%Y-%m-%d') AS DATE),
                  DATE '1970-01-01') AS mark
  FROM (VALUES ('silver'), ('gold')) AS s(stage) LEFT JOIN stage_marks m ON m.stage = s.stage
)"""

LAYERS = f"WITH {BRONZE_CTE}, {SILVER_CTE}, {GOLD_CTE}"

BRONZE_FULL_LOAD_SQL = f"WITH {BRONZE_CTE} SELECT * FROM bronze"
SILVER_LISTINGS_SQL = f"WITH {BRONZE_CTE}, {SILVER_CTE} SELECT * FROM silver"
GOLD_DASHBOARD_MART_SQL = f"{LAYERS} SELECT * FROM gold"
LATEST_SNAPSHOT_VIEW_SQL = f"{LAYERS} SELECT * FROM gold WHERE Scrape_Date = (SELECT max(Scrape_Date) FROM gold)"

DERIVE_SCRAPE_DATE_SQL = f"""
SELECT DISTINCT TIMESTAMP, CASE WHEN regexp_full_match(TIMESTAMP, '{_STAMP_RE}')
  THEN CAST(try_strptime(TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS DATE) END AS scrape_date
FROM landed_rows WHERE TIMESTAMP IS NOT NULL"""

FORMAT_RUN_TIME_SQL = """
SELECT path, strftime(modified_at, '%Y-%m-%d %H:%M:%S') AS stamp, strftime(modified_at, '%Y%m%d_%H%M%S') AS stem,
       strftime(modified_at, '%Y-%m-%d') AS mark
FROM landing_files"""

PARSE_STAR_MAP_SQL = f"""
SELECT Star_Rating_Percentage, {_star(5)} AS s5, {_star(4)} AS s4, {_star(3)} AS s3, {_star(2)} AS s2, {_star(1)} AS s1
FROM (SELECT DISTINCT Star_Rating_Percentage FROM landed_rows WHERE Star_Rating_Percentage IS NOT NULL)"""

PARSE_REVIEW_COUNT_SQL = f"""
SELECT v AS Number_of_Reviews, {_reviews('v')} AS reviews
FROM (SELECT DISTINCT {_nz('Number_of_Reviews')} AS v FROM landed_rows)"""

PARSE_SALES_COUNT_SQL = f"""
SELECT v AS Bought_Last_Month, {_sales('v')} AS bought
FROM (SELECT DISTINCT {_nz('Bought_Last_Month')} AS v FROM landed_rows)"""

PARSE_SALES_COUNT_EXACT_SQL = f"""
SELECT v AS Bought_Last_Month, {_sales_exact('v')} AS bought
FROM (SELECT DISTINCT {_nz('Bought_Last_Month')} AS v FROM landed_rows)"""

PARSE_RATING_SQL = f"""
SELECT r AS Rating, reviews, {_rating('r', 'reviews')} AS rating
FROM (SELECT DISTINCT {_nz('Rating')} AS r, {_reviews(_nz('Number_of_Reviews'))} AS reviews FROM landed_rows)"""

PARSE_MONEY_SQL = f"""
SELECT raw, {_money('raw')} AS amount FROM (
  SELECT {_nz('Price_After_Discount')} AS raw FROM landed_rows UNION SELECT {_nz('MRP')} FROM landed_rows
) WHERE raw IS NOT NULL"""

PARSE_STAR_PERCENT_SQL = f"""
WITH v AS (
  SELECT {_reviews(_nz('Number_of_Reviews'))} AS reviews,
         {_nz(_star(5))} AS s5, {_nz(_star(4))} AS s4, {_nz(_star(3))} AS s3, {_nz(_star(2))} AS s2,
         {_nz(_star(1))} AS s1
  FROM landed_rows
), pairs AS (
  SELECT s5 AS value, reviews FROM v UNION SELECT s4, reviews FROM v UNION SELECT s3, reviews FROM v
  UNION SELECT s2, reviews FROM v UNION SELECT s1, reviews FROM v
)
SELECT value, reviews, {_percent('value', 'reviews')} AS percent FROM pairs"""

SHORT_NAME_SQL = f"""
SELECT Title, {_short('Title')} AS Product_Name
FROM (SELECT DISTINCT Title FROM landed_rows WHERE Title IS NOT NULL AND Title <> 'null')"""

REPAIR_TEXT_SQL = """
SELECT field, raw, CASE WHEN field = 'Title' THEN raw ELSE replace(raw, 'â‚¹', '₹') END AS repaired FROM (
  SELECT 'MRP' AS field, MRP AS raw FROM landed_rows WHERE MRP IS NOT NULL
  UNION SELECT 'Price_After_Discount', Price_After_Discount FROM landed_rows WHERE Price_After_Discount IS NOT NULL
  UNION SELECT 'Title', Title FROM landed_rows WHERE Title IS NOT NULL
)"""

DEFAULT_IMAGE_SQL = f"""
SELECT Image_URL, coalesce(nullif(Image_URL, 'null'), '{settings.PLACEHOLDER_IMAGE_URL}') AS image
FROM (SELECT DISTINCT Image_URL FROM landed_rows)"""

STANDARDIZE_NULLS_SQL = f"""WITH {BRONZE_CTE}
SELECT {_nz('Title')} AS Title, {_nz('Number_of_Reviews')} AS Number_of_Reviews, {_nz('Rating')} AS Rating,
       {_nz('Bought_Last_Month')} AS Bought_Last_Month, {_nz('Price_After_Discount')} AS Price_After_Discount,
       {_nz('MRP')} AS MRP, {_nz('Image_URL')} AS Image_URL, {_nz('Star_Rating_Percentage')} AS Star_Rating_Percentage,
       {_nz('Category')} AS Category, {_nz('Product_ID')} AS Product_ID, {_nz('TIMESTAMP')} AS TIMESTAMP, scrape_date
FROM bronze"""

DROP_MISSING_SQL = f"""WITH {BRONZE_CTE}
SELECT Title, {_nz('Category')} AS Category, {_nz('Product_ID')} AS Product_ID, TIMESTAMP, scrape_date
FROM bronze WHERE Title IS NOT NULL AND Title <> 'null'"""

IMPUTE_PRICE_PAIR_SQL = f"""WITH {BRONZE_CTE}, t AS (
  SELECT {_nz('Category')} AS Category, {_nz('Product_ID')} AS Product_ID, TIMESTAMP,
         {_money(_nz('Price_After_Discount'))} AS p, {_money(_nz('MRP'))} AS m
  FROM bronze
)
SELECT Category, Product_ID, TIMESTAMP, coalesce(p, m) AS price, coalesce(m, p) AS mrp
FROM t WHERE p IS NOT NULL OR m IS NOT NULL"""

NEW_LANDING_FILES_SQL = """
SELECT row_number() OVER (ORDER BY path) AS seq, path, modified_at FROM landing_files
WHERE NOT is_dir AND suffix(path, '.csv') AND path NOT IN (SELECT path FROM seen_files)"""

LEDGER_UPDATE_SQL = f"""
SELECT path FROM seen_files UNION
SELECT path FROM landing_files WHERE NOT is_dir AND suffix(path, '.csv')"""

READ_STAGE_MARKS_SQL = f"WITH {MARKS_CTE} SELECT stage, mark FROM marks"

BRONZE_INGEST_NEW_FILES_SQL = f"""
WITH new_files AS (
  SELECT path FROM landing_files WHERE NOT is_dir AND suffix(path, '.csv')
  AND path NOT IN (SELECT path FROM seen_files)
), {BRONZE_CTE.replace('FROM landed_rows', 'FROM landed_rows WHERE source_file IN (SELECT path FROM new_files)')}
SELECT * FROM bronze"""

SILVER_INCREMENTAL_RUN_SQL = f"""{LAYERS}, {MARKS_CTE}
SELECT * FROM silver WHERE scrape_date > (SELECT mark FROM marks WHERE stage = 'silver')"""

GOLD_INCREMENTAL_RUN_SQL = f"""{LAYERS}, {MARKS_CTE}
SELECT * FROM gold WHERE Scrape_Date > (SELECT mark FROM marks WHERE stage = 'gold')"""

ADVANCE_WATERMARK_SQL = f"""{LAYERS}, {MARKS_CTE}, w AS (
  SELECT 'silver' AS stage, scrape_date AS d FROM silver UNION ALL SELECT 'gold', Scrape_Date FROM gold
)
SELECT m.stage, m.mark AS old_mark, coalesce(max(w.d), m.mark) AS new_mark, CAST(count(w.d) AS BIGINT) AS rows_written
FROM marks m LEFT JOIN w ON w.stage = m.stage AND w.d > m.mark GROUP BY m.stage, m.mark"""

END_TO_END_REFRESH_SQL = f"""
WITH new_files AS (
  SELECT path FROM landing_files WHERE NOT is_dir AND suffix(path, '.csv')
  AND path NOT IN (SELECT path FROM seen_files)
), {BRONZE_CTE.replace('FROM landed_rows', 'FROM landed_rows WHERE source_file IN (SELECT path FROM new_files)')},
{SILVER_CTE}, {GOLD_CTE}, {MARKS_CTE}, written AS (
  SELECT * FROM gold WHERE Scrape_Date > (SELECT max(mark) FROM marks)
)
SELECT * FROM written WHERE Scrape_Date = (SELECT max(Scrape_Date) FROM written)"""

RESTART_AFTER_STOP_SQL = f"""
WITH new_files AS (
  SELECT path FROM landing_files WHERE NOT is_dir AND suffix(path, '.csv')
  AND path NOT IN (SELECT path FROM seen_files)
), {BRONZE_CTE.replace('FROM landed_rows', 'FROM landed_rows WHERE source_file IN (SELECT path FROM new_files)')},
{SILVER_CTE}, {GOLD_CTE}, {MARKS_CTE},
s AS (SELECT * FROM silver WHERE scrape_date > (SELECT mark FROM marks WHERE stage = 'silver')),
g AS (SELECT * FROM s WHERE scrape_date > (SELECT mark FROM marks WHERE stage = 'gold'))
SELECT 'bronze' AS layer, scrape_date, count(*) AS row_count FROM bronze GROUP BY ALL
UNION ALL SELECT 'silver', scrape_date, count(*) FROM s GROUP BY ALL
UNION ALL SELECT 'gold', scrape_date, count(*) FROM g GROUP BY ALL"""

ROWS_PER_SCRAPE_DATE_SQL = f"WITH {BRONZE_CTE} SELECT scrape_date, count(*) AS row_count FROM bronze GROUP BY 1"
SCHEMA_CHECKED_APPEND_SQL = ROWS_PER_SCRAPE_DATE_SQL

MAX_SCRAPE_DATE_SQL = f"""{LAYERS}
SELECT 'bronze' AS layer, max(scrape_date) AS max_date, count(*) AS row_count FROM bronze
UNION ALL SELECT 'silver', max(scrape_date), count(*) FROM silver
UNION ALL SELECT 'gold', max(Scrape_Date), count(*) FROM gold"""

_BRONZE_COLS = [
    "Title", "Number_of_Reviews", "Rating", "Bought_Last_Month", "Price_After_Discount", "MRP", "Image_URL",
    "Star_Rating_Percentage", "Category", "Product_ID", "TIMESTAMP", "scrape_date",
]
_GOLD_COLS = [
    "Product_Name", "MRP", "Current_Price", "Discount_Amount", "Discount_Percentage", "Last_Month_Sales",
    "Total_Reviews", "Avg_Rating", "Five_Star_Percentage", "Four_Star_Percentage", "Three_Star_Percentage",
    "Two_Star_Percentage", "One_Star_Percentage", "Product_Category", "Image", "Scrape_Date",
]
_SILVER_NUMERIC = [
    "Number_of_Reviews", "5_Star_Percentage", "4_Star_Percentage", "3_Star_Percentage", "2_Star_Percentage",
    "1_Star_Percentage", "Bought_Last_Month", "Rating", "Price_After_Discount", "MRP",
]
_SILVER_TEXT = ["Title", "Image_URL", "Category", "TIMESTAMP", "Product_Name"]


def _profile(table: str, cols: list[str]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, CAST(count_if(\"{c}\" IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count_if(CAST(\"{c}\" AS VARCHAR) = 'null') AS BIGINT) AS text_null_count FROM {table}"
        for c in cols
    ]
    return " UNION ALL ".join(parts)


NULL_PROFILE_BRONZE_SQL = f"WITH {BRONZE_CTE} {_profile('bronze', _BRONZE_COLS)}"
NULL_PROFILE_GOLD_SQL = f"{LAYERS} {_profile('gold', _GOLD_COLS)}"

COLUMN_SUMMARY_SQL = f"WITH {BRONZE_CTE}, {SILVER_CTE} " + " UNION ALL ".join(
    [
        f"SELECT '{c}' AS column_name, count(\"{c}\") AS n, avg(\"{c}\") AS mean, stddev_samp(\"{c}\") AS stddev, "
        f"CAST(min(\"{c}\") AS VARCHAR) AS min_value, CAST(max(\"{c}\") AS VARCHAR) AS max_value FROM silver"
        for c in _SILVER_NUMERIC
    ]
    + [
        f"SELECT '{c}', count(\"{c}\"), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), "
        f"min(\"{c}\"), max(\"{c}\") FROM silver"
        for c in _SILVER_TEXT
    ]
)

_CLASSIFIED = f"""
classified AS (
  SELECT *, CASE
    WHEN TIMESTAMP IS NULL OR NOT regexp_full_match(TIMESTAMP, '{_STAMP_RE}')
         OR try_strptime(TIMESTAMP, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_timestamp'
    WHEN Title IS NULL OR Title = 'null' THEN 'no_title'
    WHEN {_money('Price_After_Discount')} IS NULL AND {_money('MRP')} IS NULL THEN 'no_price'
  END AS reason
  FROM (SELECT source_file, {_RAW}, count(*) AS copies FROM landed_rows GROUP BY ALL)
)"""

FILE_QUALITY_REPORT_SQL = f"""WITH {_CLASSIFIED}, per_file AS (
  SELECT source_file, sum(copies) AS landed, count(*) AS distinct_rows,
         count_if(reason = 'bad_timestamp') AS bad_stamp, count_if(reason = 'no_title') AS no_title,
         count_if(reason = 'no_price') AS unpriced, count_if(reason IS NULL) AS silver_rows
  FROM classified GROUP BY source_file
)
SELECT f.path, CAST(coalesce(landed, 0) AS BIGINT), CAST(coalesce(distinct_rows, 0) AS BIGINT),
       CAST(coalesce(bad_stamp, 0) AS BIGINT), CAST(coalesce(no_title, 0) AS BIGINT),
       CAST(coalesce(unpriced, 0) AS BIGINT), CAST(coalesce(silver_rows, 0) AS BIGINT)
FROM landing_files f LEFT JOIN per_file p ON p.source_file = f.path
WHERE NOT f.is_dir AND suffix(f.path, '.csv')"""

QUARANTINE_REJECTED_ROWS_SQL = f"""WITH {_CLASSIFIED}
SELECT source_file, Category, Product_ID, reason, Title, Price_After_Discount, MRP, TIMESTAMP
FROM classified WHERE reason IS NOT NULL"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
WITH v AS (SELECT source_file, Category, Product_ID, count(*) AS copies FROM landed_rows GROUP BY source_file, {_RAW}),
k AS (SELECT source_file, Category, Product_ID, sum(copies) AS n, count(*) AS variants FROM v GROUP BY ALL),
f AS (SELECT source_file, sum(n) AS rows, sum(variants) AS distinct_rows, max(n) AS most FROM k GROUP BY ALL)
SELECT source_file, CAST(rows AS BIGINT), CAST(distinct_rows AS BIGINT), CAST(rows - distinct_rows AS BIGINT)
FROM f WHERE most > 1"""

LATE_FILE_REPORT_SQL = f"""WITH {BRONZE_CTE.replace('SELECT ' + _RAW + ', scrape_date FROM (', 'SELECT source_file, scrape_date FROM (')}, {MARKS_CTE},
per_date AS (SELECT source_file, scrape_date, count(*) AS n FROM bronze GROUP BY ALL),
best AS (SELECT source_file, arg_max(scrape_date, n * 100000 - (scrape_date - DATE '1970-01-01')) AS scrape_date FROM per_date GROUP BY ALL)
SELECT b.source_file, b.scrape_date, f.modified_at, CAST(CAST(f.modified_at AS DATE) - b.scrape_date AS INTEGER) AS lag_days
FROM best b JOIN landing_files f ON f.path = b.source_file
WHERE b.scrape_date <= (SELECT mark FROM marks WHERE stage = 'silver')
  AND CAST(f.modified_at AS DATE) - b.scrape_date > 1"""

CATEGORY_COVERAGE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM landed_rows),
present AS (SELECT source_file, Category AS category, count(*) AS rows FROM d GROUP BY ALL),
files AS (SELECT DISTINCT source_file FROM present),
expected AS (SELECT source_file, category FROM files, scrape_targets WHERE active),
pairs AS (SELECT * FROM present UNION ALL
          SELECT e.source_file, e.category, NULL FROM expected e ANTI JOIN present p USING (source_file, category))
SELECT p.source_file, p.category, CAST(coalesce(p.rows, 0) AS BIGINT) AS rows,
  CASE WHEN t.active IS NULL THEN 'untracked' WHEN t.active AND coalesce(p.rows, 0) = 0 THEN 'missing'
       WHEN NOT t.active THEN 'inactive' ELSE 'ok' END AS status
FROM pairs p LEFT JOIN scrape_targets t ON t.category = p.category"""

CATEGORY_DAILY_SUMMARY_SQL = f"""{LAYERS}
SELECT Product_Category, Scrape_Date, count(*) AS listings, avg(Current_Price) AS avg_price,
       avg(Discount_Percentage) AS avg_discount, count_if(Discount_Amount > 0) AS discounted,
       CAST(sum(Last_Month_Sales) AS BIGINT) AS sales, avg(Avg_Rating) AS avg_rating
FROM gold GROUP BY ALL"""

LATEST_PER_CATEGORY_SQL = f"""{LAYERS}
SELECT Product_Category, Scrape_Date, Product_Name, Current_Price, MRP, Discount_Percentage FROM gold g
WHERE Scrape_Date = (SELECT max(Scrape_Date) FROM gold h WHERE h.Product_Category = g.Product_Category)"""

TOP_DISCOUNTS_LATEST_SQL = f"""{LAYERS},
latest AS (SELECT * FROM gold WHERE Scrape_Date = (SELECT max(Scrape_Date) FROM gold) AND Discount_Percentage IS NOT NULL),
best AS (
  SELECT Product_Category, Product_Name, Discount_Percentage, min(Current_Price) AS Current_Price FROM latest l
  WHERE Discount_Percentage = (SELECT max(Discount_Percentage) FROM latest m
                               WHERE m.Product_Category = l.Product_Category AND m.Product_Name = l.Product_Name)
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Product_Category
    ORDER BY Discount_Percentage DESC, Current_Price ASC, Product_Name ASC) AS rank FROM best
)
SELECT Product_Category, CAST(rank AS INTEGER), Product_Name, Discount_Percentage, Current_Price FROM ranked WHERE rank <= 10"""

BEST_RATED_IN_BUDGET_SQL = f"""{LAYERS},
latest AS (
  SELECT * FROM gold g WHERE Scrape_Date = (SELECT max(Scrape_Date) FROM gold h WHERE h.Product_Category = g.Product_Category)
  AND Current_Price <= 2000 AND Total_Reviews >= 100
),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY Product_Category, Product_Name
    ORDER BY Current_Price ASC, Total_Reviews DESC, Avg_Rating DESC NULLS LAST) AS r FROM latest
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Product_Category
    ORDER BY Avg_Rating DESC NULLS LAST, Total_Reviews DESC, Current_Price ASC, Product_Name ASC) AS rank
  FROM picked WHERE r = 1
)
SELECT Product_Category, CAST(rank AS INTEGER), Product_Name, Avg_Rating, Total_Reviews, Current_Price
FROM ranked WHERE rank <= 5"""

PRICE_HISTORY_SQL = f"""{LAYERS}
SELECT Product_Category, Product_Name, Scrape_Date, min(Current_Price) AS min_price, max(Current_Price) AS max_price,
       count(*) AS observations FROM gold GROUP BY ALL"""

PRICE_DROP_ALERTS_SQL = f"""{LAYERS},
h AS (SELECT Product_Category, Product_Name, Scrape_Date, min(Current_Price) AS min_price FROM gold GROUP BY ALL),
l AS (SELECT *, lag(Scrape_Date) OVER w AS prev_date, lag(min_price) OVER w AS prev_price FROM h
      WINDOW w AS (PARTITION BY Product_Category, Product_Name ORDER BY Scrape_Date))
SELECT Product_Category, Product_Name, Scrape_Date, prev_date, prev_price, min_price, 1 - min_price / prev_price AS drop
FROM l WHERE prev_date IS NOT NULL AND prev_price > 0 AND min_price <= prev_price * (1 - 0.10)"""

PRODUCT_FIRST_LAST_SEEN_SQL = f"""{LAYERS}
SELECT Product_Category, Product_Name, min(Scrape_Date), max(Scrape_Date), count(DISTINCT Scrape_Date), count(*)
FROM gold GROUP BY ALL"""

NEW_AND_DROPPED_PRODUCTS_SQL = f"""{LAYERS},
dates AS (SELECT DISTINCT Product_Category, Scrape_Date FROM gold),
r AS (SELECT *, row_number() OVER (PARTITION BY Product_Category ORDER BY Scrape_Date DESC) AS k FROM dates),
pair AS (SELECT Product_Category, max(Scrape_Date) AS d1, min(Scrape_Date) AS d0 FROM r WHERE k <= 2
         GROUP BY ALL HAVING count(*) = 2),
on1 AS (SELECT DISTINCT g.Product_Category, Product_Name FROM gold g JOIN pair p USING (Product_Category) WHERE Scrape_Date = d1),
on0 AS (SELECT DISTINCT g.Product_Category, Product_Name FROM gold g JOIN pair p USING (Product_Category) WHERE Scrape_Date = d0)
SELECT a.Product_Category, a.Product_Name, 'new', p.d0, p.d1 FROM on1 a JOIN pair p USING (Product_Category)
WHERE NOT EXISTS (SELECT 1 FROM on0 b WHERE b.Product_Category = a.Product_Category AND b.Product_Name = a.Product_Name)
UNION ALL
SELECT a.Product_Category, a.Product_Name, 'dropped', p.d0, p.d1 FROM on0 a JOIN pair p USING (Product_Category)
WHERE NOT EXISTS (SELECT 1 FROM on1 b WHERE b.Product_Category = a.Product_Category AND b.Product_Name = a.Product_Name)"""

REVIEW_VELOCITY_SQL = f"""{LAYERS},
h AS (SELECT Product_Category, Product_Name, Scrape_Date, max(Total_Reviews) AS reviews FROM gold GROUP BY ALL),
l AS (SELECT *, lag(reviews) OVER w AS prev_reviews, lag(Scrape_Date) OVER w AS prev_date FROM h
      WINDOW w AS (PARTITION BY Product_Category, Product_Name ORDER BY Scrape_Date))
SELECT Product_Category, Product_Name, Scrape_Date, reviews, prev_reviews,
       CAST(reviews AS BIGINT) - prev_reviews AS gained,
       (CAST(reviews AS BIGINT) - prev_reviews) / (Scrape_Date - prev_date) AS per_day
FROM l WHERE prev_date IS NOT NULL"""

SEARCH_RANK_TRACKING_SQL = """
SELECT source_file, Category, Title, min(TRY_CAST(Product_ID AS INTEGER)) AS best_position,
       count(DISTINCT TRY_CAST(Product_ID AS INTEGER)) AS appearances
FROM landed_rows WHERE Title IS NOT NULL AND Title <> 'null' GROUP BY ALL"""

NEGATIVE_DISCOUNT_REPORT_SQL = f"""{LAYERS}
SELECT Product_Category, Scrape_Date, count_if(MRP < Current_Price) AS negative, count(*) AS listings,
       min(CASE WHEN MRP < Current_Price THEN Discount_Percentage END) AS worst
FROM gold GROUP BY ALL HAVING count_if(MRP < Current_Price) > 0"""

HISTOGRAM_RATING_GAP_SQL = f"""{LAYERS},
h AS (
  SELECT *, Five_Star_Percentage + Four_Star_Percentage + Three_Star_Percentage + Two_Star_Percentage
            + One_Star_Percentage AS s FROM gold
  WHERE Five_Star_Percentage IS NOT NULL AND Four_Star_Percentage IS NOT NULL AND Three_Star_Percentage IS NOT NULL
    AND Two_Star_Percentage IS NOT NULL AND One_Star_Percentage IS NOT NULL
)
SELECT Product_Category, Scrape_Date, count(*) AS rows,
       avg(Avg_Rating - (5 * Five_Star_Percentage + 4 * Four_Star_Percentage + 3 * Three_Star_Percentage
           + 2 * Two_Star_Percentage + One_Star_Percentage) / s) AS mean_gap,
       count_if(s < 97 OR s > 103) AS bad_sum
FROM h WHERE s > 0 GROUP BY ALL"""

SEARCH_PAGE_GRID_SQL = f"""
SELECT category, CAST(page AS INTEGER) AS page,
  '{settings.SEARCH_URL}?k=' || replace(url_encode(trim(search_terms)), '%20', '+') || CASE WHEN page > 1 THEN '&page=' || page ELSE '' END AS url
FROM scrape_targets, range(1, coalesce(max_pages, {settings.DEFAULT_MAX_PAGES}) + 1) AS t(page) WHERE active"""

DUPLICATE_PAGE_CAPTURES_SQL = """
SELECT min(page_id) AS keep_id, url, count(*) AS copies, list_sort(list(page_id)) AS page_ids
FROM result_pages GROUP BY url, html HAVING count(*) >= 2"""

REGISTER_CATALOG_SQL = f"""{LAYERS}
SELECT '{settings.SILVER_TABLE}' AS name, 'table' AS kind, count(*) AS row_count FROM silver
UNION ALL SELECT '{settings.GOLD_TABLE}', 'table', count(*) FROM gold
UNION ALL SELECT '{settings.LATEST_VIEW}', 'view', count(*) FROM gold WHERE Scrape_Date = (SELECT max(Scrape_Date) FROM gold)"""

CSV_EXPORT_ROUNDTRIP_SQL = f"SELECT DISTINCT source_file, {_RAW} FROM landed_rows"

REPROCESS_FROM_DATE_SQL = f"""{LAYERS}, {MARKS_CTE}
SELECT * FROM gold WHERE Scrape_Date >= (SELECT mark FROM marks WHERE stage = 'silver')"""

PREVIEW_BRONZE_SQL = f"""WITH {BRONZE_CTE.replace('SELECT ' + _RAW + ', scrape_date FROM (', 'SELECT source_file, ' + _RAW + ', scrape_date FROM (')}
SELECT * FROM bronze ORDER BY source_file, Category, TRY_CAST(Product_ID AS INTEGER) NULLS FIRST, Product_ID LIMIT 20"""
