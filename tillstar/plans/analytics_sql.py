"""Reference SQL (DuckDB dialect) for some of the sales and store analytics."""

from tillstar.plans.star_sql import CONFORMED_TABLES_SQL as _C, PRODUCT_VERSIONS_SQL as _V

STORE_FOOTPRINT_SQL = _C + """
SELECT continent, country_code, store_type, COUNT(*) AS n_stores,
       CAST(SUM(staff_numbers) AS BIGINT) AS total_staff, MIN(opening_date) AS oldest_opening
FROM dim_store_details GROUP BY continent, country_code, store_type
"""

SALES_BY_TIME_PERIOD_SQL = _C + """
SELECT d.time_period, COUNT(*) AS n_lines, CAST(SUM(s.amount) AS DECIMAL(18,2)) AS total_sales
FROM sale_amounts s JOIN dim_date_times d USING (date_uuid) GROUP BY d.time_period
"""

REVENUE_BY_CATEGORY_SQL = _C + """
, by_cat AS (
  SELECT p.category, CAST(SUM(s.product_quantity) AS BIGINT) AS units, SUM(s.amount) AS total
  FROM sale_amounts s JOIN dim_products p USING (product_code) GROUP BY p.category
)
SELECT category, units, CAST(total AS DECIMAL(18,2)) AS total_sales,
       CAST(round(CAST(total * 100 AS DECIMAL(38,2)) / (SELECT SUM(total) FROM by_cat), 2)
            AS DECIMAL(5,2)) AS percentage
FROM by_cat
"""

DUPLICATE_FACT_ROWS_SQL = """
SELECT level_0, n_copies FROM (
  SELECT level_0, "index", date_uuid, first_name, last_name, user_uuid, card_number,
         store_code, product_code, col_1, product_quantity, COUNT(*) AS n_copies
  FROM orders_table
  GROUP BY level_0, "index", date_uuid, first_name, last_name, user_uuid, card_number,
           store_code, product_code, col_1, product_quantity
) WHERE n_copies > 1
"""

# Sale lines with a known product and time, as most of the queries below count them.
_TIMED = _C + """
, timed AS (SELECT s.*, d.date_time FROM sale_amounts s JOIN dim_date_times d USING (date_uuid))
"""

SALES_MART_SQL = _C + """
SELECT f.date_uuid, d.date_time, d.time_period, f.user_uuid, u.country_code, c.card_provider, f.store_code, s.store_type, s.locality, s.country_code,
       s.continent, f.product_code, p.product_name, p.category, p.weight_class, p.product_price, f.product_quantity,
       CAST(CAST(CAST(p.product_price AS VARCHAR) AS DECIMAL(12,2)) * f.product_quantity AS DECIMAL(18,2)) AS amount
FROM fact_orders f LEFT JOIN dim_date_times d USING (date_uuid) LEFT JOIN dim_user_details u USING (user_uuid)
LEFT JOIN dim_card_details c USING (card_number) LEFT JOIN dim_store_details s USING (store_code) LEFT JOIN dim_products p USING (product_code)
"""

SALES_CUBE_SQL = _C + """
, lines AS (SELECT s.country_code, s.store_type, p.category, year(d.date_time) AS year, f.user_uuid,
                   CAST(CAST(p.product_price AS VARCHAR) AS DECIMAL(12,2)) * f.product_quantity AS amount
            FROM fact_orders f JOIN dim_date_times d USING (date_uuid) JOIN dim_products p USING (product_code) JOIN dim_store_details s USING (store_code))
SELECT concat_ws('+', CASE WHEN GROUPING(country_code) = 0 THEN 'country_code' END, CASE WHEN GROUPING(store_type) = 0 THEN 'store_type' END,
                 CASE WHEN GROUPING(category) = 0 THEN 'category' END, CASE WHEN GROUPING(year) = 0 THEN 'year' END) AS grouped_by,
       country_code, store_type, category, year, COUNT(*), COUNT(DISTINCT user_uuid), CAST(SUM(amount) AS DECIMAL(18,2))
FROM lines GROUP BY CUBE (country_code, store_type, category, year)
"""

USER_PURCHASE_SESSIONS_SQL = _TIMED + """
, gaps AS (SELECT *, date_time - LAG(date_time) OVER (PARTITION BY user_uuid ORDER BY date_time) AS gap FROM timed WHERE user_uuid IS NOT NULL),
numbered AS (SELECT *, SUM(CASE WHEN gap <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY user_uuid ORDER BY date_time RANGE UNBOUNDED PRECEDING) AS session FROM gaps)
SELECT user_uuid, MIN(date_time), MAX(date_time), COUNT(*), CAST(SUM(amount) AS DECIMAL(18,2)) FROM numbered GROUP BY user_uuid, session
"""

CUSTOMER_COHORT_RETENTION_SQL = _TIMED + """
, months AS (SELECT user_uuid, date_trunc('month', date_time) AS month, amount FROM timed JOIN dim_user_details USING (user_uuid)),
firsts AS (SELECT user_uuid, MIN(month) AS cohort FROM months GROUP BY user_uuid)
SELECT CAST(cohort AS DATE), CAST(datediff('month', cohort, month) AS INTEGER) AS since, ANY_VALUE(n), COUNT(DISTINCT user_uuid),
       COUNT(DISTINCT user_uuid) / ANY_VALUE(n), CAST(SUM(amount) AS DECIMAL(18,2))
FROM months JOIN firsts USING (user_uuid) JOIN (SELECT cohort, COUNT(*) AS n FROM firsts GROUP BY cohort) USING (cohort) GROUP BY cohort, since
"""

_KM = "2 * 6371.0 * asin(sqrt(least(1, sin(radians({b}.latitude - {a}.latitude) / 2) ** 2 + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * sin(radians({b}.longitude - {a}.longitude) / 2) ** 2)))"

CARD_TRAVEL_ALERTS_SQL = _C + f"""
, places AS (SELECT store_code, MIN(latitude) AS latitude, MIN(longitude) AS longitude FROM dim_store_details GROUP BY store_code
             HAVING COUNT(latitude) = COUNT(*) AND COUNT(longitude) = COUNT(*) AND COUNT(DISTINCT (latitude, longitude)) = 1),
uses AS (SELECT DISTINCT card_number, date_time, store_code FROM fact_orders JOIN dim_date_times USING (date_uuid) JOIN places USING (store_code) WHERE card_number IS NOT NULL),
pairs AS (SELECT *, LAG(date_time) OVER w AS before_time, LAG(store_code) OVER w AS before_store FROM uses WINDOW w AS (PARTITION BY card_number ORDER BY date_time, store_code)),
measured AS (SELECT p.*, {_KM.format(a="a", b="b")} AS km, date_diff('microsecond', before_time, date_time) / 3600000000 AS hours
             FROM pairs p JOIN places a ON a.store_code = before_store JOIN places b ON b.store_code = p.store_code)
SELECT card_number, before_time, before_store, date_time, store_code, km, CASE WHEN hours > 0 THEN km / hours END FROM measured WHERE km > 900 * hours
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _C + """
, items AS (SELECT DISTINCT user_uuid, CAST(date_time AS DATE) AS day, product_code FROM fact_orders JOIN dim_date_times USING (date_uuid)
            WHERE user_uuid IS NOT NULL AND product_code IS NOT NULL)
SELECT a.product_code, b.product_code, COUNT(*), COUNT(*) / (SELECT COUNT(*) FROM (SELECT DISTINCT user_uuid, day FROM items)),
       COUNT(*) / (SELECT COUNT(*) FROM items i WHERE i.product_code = a.product_code)
FROM items a JOIN items b ON a.user_uuid = b.user_uuid AND a.day = b.day AND a.product_code < b.product_code
GROUP BY a.product_code, b.product_code HAVING COUNT(*) >= {min_baskets}
"""

PRODUCT_ABC_CLASSES_SQL = _C + """
, totals AS (SELECT product_code, COALESCE(total, 0) AS total FROM (SELECT DISTINCT product_code FROM dim_products WHERE product_code IS NOT NULL)
             LEFT JOIN (SELECT product_code, SUM(amount) AS total FROM sale_amounts GROUP BY product_code) USING (product_code)),
placed AS (SELECT *, ROW_NUMBER() OVER w AS position, SUM(total) OVER w - total AS before, (SELECT SUM(total) FROM totals) AS every
           FROM totals WINDOW w AS (ORDER BY total DESC, product_code ROWS UNBOUNDED PRECEDING))
SELECT product_code, position, CAST(total AS DECIMAL(18,2)), CASE WHEN every != 0 THEN CAST(before + total AS DOUBLE) / CAST(every AS DOUBLE) END,
       CASE WHEN before * 100 < every * 80 THEN 'A' WHEN before * 100 < every * 95 THEN 'B' ELSE 'C' END FROM placed
"""

NEAREST_STORE_SQL = _C + f"""
, places AS (SELECT * FROM dim_store_details WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT a.store_code, b.store_code AS other, {_KM.format(a="a", b="b")} AS km FROM places a JOIN places b ON a.store_code != b.store_code)
SELECT store_code, arg_min(other, (km, other)), MIN(km) FROM pairs GROUP BY store_code
"""

BASKET_SIZE_DISTRIBUTION_SQL = _C + """
, baskets AS (SELECT SUM(COALESCE(product_quantity, 0)) AS units FROM fact_orders JOIN dim_date_times USING (date_uuid)
              WHERE user_uuid IS NOT NULL GROUP BY user_uuid, CAST(date_time AS DATE))
SELECT CAST(units AS BIGINT) AS basket_units, COUNT(*), SUM(COUNT(*)) OVER (ORDER BY units) / CAST((SELECT COUNT(*) FROM baskets) AS DOUBLE) FROM baskets GROUP BY units
"""

PRODUCT_HISTORY_SQL = _V + "SELECT * FROM versions"

SALES_AT_DATED_PRICES_SQL = _V + """
, priced AS (SELECT *, CAST(CAST(product_price AS VARCHAR) AS DECIMAL(12,2)) AS price FROM versions)
SELECT year(d.date_time) AS year, v.category, COUNT(*), CAST(SUM(f.product_quantity * v.price) AS DECIMAL(18,2)), CAST(SUM(f.product_quantity * c.price) AS DECIMAL(18,2))
FROM fact_orders f JOIN dim_date_times d USING (date_uuid) JOIN priced v ON v.product_code = f.product_code
 AND (v.valid_from IS NULL OR v.valid_from <= d.date_time) AND (v.valid_to IS NULL OR d.date_time < v.valid_to)
JOIN priced c ON c.product_code = f.product_code AND c.is_current GROUP BY year(d.date_time), v.category
"""

# One dimension at a time: its rows by key, beside the fact rows that hold the key.
_REPEATED = """SELECT '{dim}', '{key}', CAST(d.k AS VARCHAR), d.n, d.v, f.n, d.n * f.n
FROM (SELECT {key} AS k, COUNT(*) AS n, COUNT(DISTINCT t) AS v FROM {rows} t WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1) d
JOIN (SELECT {key} AS k, COUNT(*) AS n FROM fact_orders GROUP BY {key}) f ON f.k = d.k"""
_DIMENSIONS = {"dim_user_details": "user_uuid", "dim_card_details": "card_number", "dim_store_details": "store_code", "dim_products": "product_code", "dim_date_times": "date_uuid"}

REPEATED_DIMENSION_KEYS_SQL = _V + """
, all_products AS (SELECT * FROM dim_products UNION ALL SELECT * EXCLUDE (number, valid_from) FROM revised_products)
""" + " UNION ALL ".join(_REPEATED.format(dim=dim, key=key, rows="all_products" if dim == "dim_products" else dim) for dim, key in _DIMENSIONS.items())
