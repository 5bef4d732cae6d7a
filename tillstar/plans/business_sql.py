"""Reference SQL (DuckDB dialect) for the business questions in ``plans.business``.

Each constant reads the raw tables through ``CONFORMED_TABLES_SQL`` and
states what the matching query returns, with the default parameters.
"""

from tillstar.plans.star_sql import CONFORMED_TABLES_SQL as _C

STORES_PER_COUNTRY_SQL = _C + """
SELECT country_code AS country, COUNT(country_code) AS total_no_of_stores
FROM dim_store_details GROUP BY country_code
ORDER BY total_no_of_stores DESC, country ASC
"""

TOP_LOCALITIES_SQL = _C + """
SELECT locality, COUNT(locality) AS total_no_stores
FROM dim_store_details GROUP BY locality
ORDER BY total_no_stores DESC, locality ASC LIMIT 7
"""

STAFF_PER_COUNTRY_SQL = _C + """
SELECT CAST(SUM(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code
FROM dim_store_details GROUP BY country_code
ORDER BY total_staff_numbers DESC NULLS FIRST, country_code ASC
"""

TOP_SALES_MONTHS_SQL = _C + """
SELECT CAST(SUM(s.amount) AS DECIMAL(18,2)) AS total_sales, CAST(month(d.date_time) AS INT) AS month
FROM sale_amounts s JOIN dim_date_times d USING (date_uuid)
WHERE s.store_code IN (SELECT store_code FROM dim_store_details)
GROUP BY 2 ORDER BY total_sales DESC NULLS FIRST, month ASC LIMIT 6
"""

WEB_VS_OFFLINE_SQL = _C + """
SELECT COUNT(f.product_quantity) AS number_of_sales,
       CAST(SUM(f.product_quantity) AS BIGINT) AS product_quantity_count,
       CASE WHEN s.store_type IS NOT DISTINCT FROM 'Web Portal' THEN 'Web' ELSE 'Offline' END
         AS location
FROM fact_orders f JOIN dim_store_details s USING (store_code)
GROUP BY 3 ORDER BY number_of_sales ASC, location ASC
"""

SALES_SHARE_BY_STORE_TYPE_SQL = _C + """
, by_type AS (
  SELECT st.store_type, SUM(s.amount) AS total
  FROM sale_amounts s JOIN dim_store_details st USING (store_code)
  GROUP BY st.store_type
)
SELECT store_type, CAST(total AS DECIMAL(18,2)) AS total_sales,
       CAST(round(CAST(total * 100 AS DECIMAL(38,2)) / (SELECT SUM(total) FROM by_type), 2)
            AS DECIMAL(5,2)) AS percentage
FROM by_type ORDER BY total_sales DESC NULLS FIRST, store_type ASC
"""

TOP_YEAR_MONTHS_SQL = _C + """
SELECT CAST(SUM(s.amount) AS DECIMAL(18,2)) AS total_sales,
       CAST(year(d.date_time) AS INT) AS year, CAST(month(d.date_time) AS INT) AS month
FROM sale_amounts s JOIN dim_date_times d USING (date_uuid)
GROUP BY 2, 3 ORDER BY total_sales DESC NULLS FIRST, year ASC, month ASC LIMIT 10
"""

BEST_MONTH_PER_YEAR_SQL = _C + """
, ym AS (
  SELECT CAST(year(d.date_time) AS INT) AS year, CAST(month(d.date_time) AS INT) AS month,
         CAST(SUM(s.amount) AS DECIMAL(18,2)) AS total_sales
  FROM sale_amounts s JOIN dim_date_times d USING (date_uuid) GROUP BY 1, 2
)
SELECT year, month, total_sales FROM (
  SELECT *, row_number() OVER (PARTITION BY year
                               ORDER BY total_sales DESC NULLS LAST, month ASC) AS rn
  FROM ym) WHERE rn = 1
"""

COUNTRY_SALES_BY_STORE_TYPE_SQL = _C + """
SELECT CAST(SUM(s.amount) AS DECIMAL(18,2)) AS total_sales, st.store_type, st.country_code
FROM sale_amounts s JOIN dim_store_details st USING (store_code)
WHERE st.country_code = 'DE'
GROUP BY st.store_type, st.country_code
ORDER BY total_sales ASC NULLS LAST, store_type ASC
"""

SALES_VELOCITY_SQL = _C + """
, gaps AS (
  SELECT year(date_time) AS year,
         epoch_us(lead(date_time) OVER (ORDER BY date_time)) - epoch_us(date_time) AS gap
  FROM dim_date_times
), means AS (
  SELECT CAST(year AS INT) AS year,
         CAST(round(CAST(SUM(gap) AS DECIMAL(38,0)) / COUNT(gap), 0) AS BIGINT) AS m
  FROM gaps GROUP BY year
)
SELECT year,
       CASE WHEN m IS NOT NULL THEN
         'hours: ' || (m // 3600000000) || ' minutes: ' || ((m % 3600000000) // 60000000)
         || ' seconds: ' || ((m % 60000000) // 1000000) || '.'
         || lpad(CAST(m % 1000000 AS VARCHAR), 6, '0') END AS actual_time_taken
FROM means ORDER BY m DESC NULLS FIRST, year ASC LIMIT 5
"""
