"""Reference SQL (DuckDB dialect) for what the streams return once all landed rows are read."""

from tillstar.plans.star_sql import CONFORMED_TABLES_SQL as _C

# Sale-time rows as the date dimension holds them, with the time they landed.
_LANDED = _C + """
, landed AS (
  SELECT CAST(strptime(year || '-' || month || '-' || day || ' ' || "timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS date_time,
         time_period, lower(date_uuid) AS date_uuid, received_at
  FROM date_times WHERE "timestamp" LIKE '%:%'
)
"""

ORDERS_TO_FACT_SQL = _C + "SELECT date_uuid, user_uuid, card_number, store_code, product_code, product_quantity FROM fact_orders"

DATE_TIMES_UPSERT_SQL = _LANDED + """
SELECT date_uuid, (arg_max((date_time, time_period), (received_at, date_time)))[1], (arg_max((date_time, time_period), (received_at, date_time)))[2]
FROM landed GROUP BY date_uuid
"""

HOURLY_SALES_SQL = _LANDED + """
SELECT date_trunc('hour', date_time) AS window_start, date_trunc('hour', date_time) + INTERVAL 1 HOUR, COUNT(*), CAST(SUM(amount) AS DECIMAL(18,2))
FROM landed JOIN sale_amounts USING (date_uuid) WHERE received_at <= date_time + INTERVAL 48 HOUR GROUP BY window_start
"""

LATE_ROWS_REPORT_SQL = _LANDED + """
SELECT CAST(received_at AS DATE) AS received_date, COUNT(*), COUNT(*) FILTER (received_at > date_time + INTERVAL 48 HOUR),
       CAST(floor(MAX(epoch_us(received_at) - epoch_us(date_time)) / 1000000) AS BIGINT)
FROM landed GROUP BY received_date
"""

STORE_RUNNING_TOTALS_SQL = _C + """
, lines AS (SELECT DISTINCT level_0, store_code, product_code, product_quantity FROM orders_table)
SELECT store_code, COUNT(*), CAST(SUM(product_quantity) AS BIGINT),
       CAST(SUM(CAST(CAST(product_price AS VARCHAR) AS DECIMAL(12,2)) * product_quantity) AS DECIMAL(18,2))
FROM lines JOIN dim_products USING (product_code) JOIN dim_store_details USING (store_code) GROUP BY store_code
"""
