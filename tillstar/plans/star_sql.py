"""Reference SQL (DuckDB dialect) for the conformed star schema.

``CONFORMED_TABLES_SQL`` is a ``WITH`` prefix that rebuilds the six warehouse
tables from the raw tables registered as views under their own names
(``legacy_users``, ``card_pages``, ``store_responses``, ``product_catalog``,
``orders_table``, ``date_times``). Queries append their ``SELECT`` to it and
read ``dim_user_details``, ``dim_card_details``, ``dim_store_details``,
``dim_products``, ``dim_date_times`` and ``fact_orders`` (the conformed
``orders_table``). It states the same cleaning rules as ``plans.conform``
independently of Spark, so tests can compare the two; the failure checks
(bad UUIDs, over-long text) are left out because valid data never hits them.
"""

from __future__ import annotations


def _text_clean(col: str, null_tokens: str, junk: bool) -> str:
    expr = f"CASE WHEN {col} IN ({null_tokens}) THEN NULL ELSE {col} END"
    if junk:
        expr = f"CASE WHEN regexp_matches({expr}, '^[A-Z0-9]{{10}}') THEN NULL ELSE {expr} END"
    return expr


def _mixed_date(col: str) -> str:
    return ("CAST(COALESCE("
            f"try_strptime({col}, '%Y-%m-%d'), try_strptime({col}, '%Y/%m/%d'), "
            f"try_strptime({col}, '%Y %B %d'), try_strptime({col}, '%B %Y %d'), "
            f"try_strptime({col}, '%m/%d/%Y'), try_strptime({col}, '%d/%m/%Y')) AS DATE)")


def _uuid(col: str) -> str:
    return (f"regexp_replace(lower({col}), '^\\{{?([0-9a-f]{{8}})-?([0-9a-f]{{4}})-?"
            f"([0-9a-f]{{4}})-?([0-9a-f]{{4}})-?([0-9a-f]{{12}})\\}}?$', "
            f"'\\1-\\2-\\3-\\4-\\5')")


_USER_TEXT = ["first_name", "last_name", "date_of_birth", "company", "email_address",
              "address", "country", "country_code", "phone_number", "join_date", "user_uuid"]
_STORE_FIELDS = ["index", "address", "longitude", "lat", "locality", "store_code",
                 "staff_numbers", "opening_date", "store_type", "latitude", "country_code",
                 "continent"]

_NUM = "([0-9]*\\.?[0-9]+)"
_TAIL = "(?: ?\\.)?\\s*$"
_FIRST = f"^\\s*{_NUM}\\s*[x*]\\s*{_NUM}\\s*(kg|g|ml|oz)?{_TAIL}"
_LAST = f"^\\s*{_NUM}\\s*(kg|g|ml|oz)\\s*[x*]\\s*{_NUM}{_TAIL}"
_SINGLE = f"^\\s*{_NUM}\\s*(kg|g|ml|oz)?{_TAIL}"


def _kg(amount: str, unit: str, bare: str) -> str:
    u = f"COALESCE(NULLIF({unit}, ''), '{bare}')"
    return (f"CASE {u} WHEN 'kg' THEN {amount} WHEN 'g' THEN {amount} / 1000.0 "
            f"WHEN 'ml' THEN {amount} / 1000.0 WHEN 'oz' THEN {amount} * 28.35 / 1000.0 END")


def _weight(col: str) -> str:
    def g(p: str, i: int) -> str:
        return f"regexp_extract({col}, '{p}', {i})"
    first = f"CAST({g(_FIRST, 1)} AS DOUBLE) * ({_kg(f'CAST({g(_FIRST, 2)} AS DOUBLE)', g(_FIRST, 3), 'g')})"
    last = f"CAST({g(_LAST, 3)} AS DOUBLE) * ({_kg(f'CAST({g(_LAST, 1)} AS DOUBLE)', g(_LAST, 2), 'g')})"
    single = _kg(f"CAST({g(_SINGLE, 1)} AS DOUBLE)", g(_SINGLE, 2), "kg")
    return (f"CASE WHEN regexp_matches({col}, '{_FIRST}') THEN {first} "
            f"WHEN regexp_matches({col}, '{_LAST}') THEN {last} "
            f"WHEN regexp_matches({col}, '{_SINGLE}') THEN {single} END")


def _readable(col: str) -> str:
    return (f"(regexp_matches({col}, '{_FIRST}') OR regexp_matches({col}, '{_LAST}') "
            f"OR regexp_matches({col}, '{_SINGLE}'))")


def _products(name: str, source: str, number: str, more: str = "") -> str:
    """The conformed products of one raw table, with ``more`` of its columns in front."""
    return f"""{name}_kept AS (
  SELECT * FROM {source}
  WHERE product_name IS NOT NULL AND product_price IS NOT NULL AND weight IS NOT NULL
    AND category IS NOT NULL AND "EAN" IS NOT NULL AND date_added IS NOT NULL
    AND uuid IS NOT NULL AND removed IS NOT NULL AND product_code IS NOT NULL
    AND "{number}" IS NOT NULL
    AND ({_readable('weight')} OR length(weight) < 10)
),
{name} AS (
  SELECT {more}product_code, product_name,
         CAST(replace(product_price, '£', '') AS DOUBLE) AS product_price,
         w AS weight, category, "EAN", {_mixed_date('date_added')} AS date_added,
         {_uuid('uuid')} AS uuid, removed IS DISTINCT FROM 'Removed' AS still_available,
         CASE WHEN w < 2 THEN 'Light' WHEN w < 40 THEN 'Mid_Sized' WHEN w < 140 THEN 'Heavy'
              WHEN w >= 140 THEN 'Truck_Required' END AS weight_class
  FROM (SELECT *, {_weight('weight')} AS w FROM {name}_kept)
)"""


CONFORMED_TABLES_SQL = f"""
WITH users_nulled AS (
  SELECT {", ".join(f"{_text_clean(c, "'NULL'", True)} AS {c}" for c in _USER_TEXT)}
  FROM legacy_users
),
dim_user_details AS (
  SELECT {_uuid('user_uuid')} AS user_uuid, first_name, last_name,
         {_mixed_date('date_of_birth')} AS date_of_birth, company,
         CASE WHEN replace(email_address, '@@', '@') LIKE '%@%'
              THEN replace(email_address, '@@', '@') END AS email_address,
         replace(address, chr(10), ' ') AS address, country,
         replace(country_code, 'GGB', 'GB') AS country_code, phone_number,
         {_mixed_date('join_date')} AS join_date
  FROM users_nulled WHERE user_uuid IS NOT NULL
),
cards_nulled AS (
  SELECT CASE WHEN regexp_matches(c, '\\p{{L}}') THEN NULL ELSE c END AS card_number,
         expiry_date, card_provider, date_payment_confirmed
  FROM (SELECT {_text_clean('card_number', "'NULL'", False)} AS c,
               {_text_clean('expiry_date', "'NULL'", False)} AS expiry_date,
               {_text_clean('card_provider', "'NULL'", False)} AS card_provider,
               {_text_clean('date_payment_confirmed', "'NULL'", False)} AS date_payment_confirmed
        FROM card_pages WHERE card_number IS DISTINCT FROM 'card_number')
),
dim_card_details AS (
  SELECT replace(card_number, '?', '') AS card_number,
         CAST(last_day(CASE WHEN year(try_strptime('1/' || expiry_date, '%d/%m/%y')) > 2068
              THEN try_strptime('1/' || expiry_date, '%d/%m/%y') - INTERVAL 100 YEAR
              ELSE try_strptime('1/' || expiry_date, '%d/%m/%y') END) AS DATE) AS expiry_date,
         card_provider,
         {_mixed_date('date_payment_confirmed')} AS date_payment_confirmed
  FROM cards_nulled
  WHERE card_number IS NOT NULL AND expiry_date IS NOT NULL AND card_provider IS NOT NULL
    AND date_payment_confirmed IS NOT NULL
),
store_records AS (
  SELECT store_number,
         {", ".join(f"json_extract_string(body, '$.{f}') AS {f}" for f in _STORE_FIELDS)}
  FROM (SELECT store_number, arg_min(body, (fetched_at, body)) AS body
        FROM store_responses WHERE http_status = 200 GROUP BY store_number)
),
stores_nulled AS (
  SELECT {", ".join(f"{_text_clean(f, "'NULL', 'N/A', ''", False)} AS {f}"
                    for f in _STORE_FIELDS if f not in ("lat", "index"))}
  FROM store_records
),
dim_store_details AS (
  SELECT store_code, COALESCE(replace(address, chr(10), ' '), 'N/A') AS address,
         CAST(longitude AS DOUBLE) AS longitude, CAST(latitude AS DOUBLE) AS latitude,
         COALESCE(locality, 'N/A') AS locality,
         CAST(NULLIF(regexp_replace(staff_numbers, '[^0-9]', '', 'g'), '') AS SMALLINT)
           AS staff_numbers,
         {_mixed_date('opening_date')} AS opening_date, store_type, country_code,
         CASE continent WHEN 'eeEurope' THEN 'Europe' WHEN 'eeAmerica' THEN 'America'
              ELSE continent END AS continent
  FROM stores_nulled
  WHERE country_code IS NOT NULL AND length(country_code) < 10
),
{_products('dim_products', 'product_catalog', 'index')},
fact_orders AS (
  SELECT {_uuid('date_uuid')} AS date_uuid, {_uuid('user_uuid')} AS user_uuid,
         card_number, store_code, product_code,
         CAST(product_quantity AS SMALLINT) AS product_quantity
  FROM orders_table
),
dim_date_times AS (
  SELECT CAST(strptime(year || '-' || month || '-' || day || ' ' || "timestamp",
                       '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS date_time,
         time_period, {_uuid('date_uuid')} AS date_uuid
  FROM date_times WHERE "timestamp" LIKE '%:%'
),
sale_amounts AS (
  SELECT f.*, p.product_price,
         CAST(CAST(CAST(p.product_price AS VARCHAR) AS DECIMAL(12,2)) * f.product_quantity
              AS DECIMAL(18,2)) AS amount
  FROM fact_orders f JOIN dim_products p USING (product_code)
)
"""

# Dated versions of each product, from the catalogue and its revisions.
PRODUCT_VERSIONS_SQL = CONFORMED_TABLES_SQL + f"""
, {_products('numbered_products', 'product_catalog', 'index', '"index" AS number, CAST(NULL AS TIMESTAMP) AS valid_from, ')}
, {_products('revised_products', 'product_revisions', 'revision', 'revision AS number, delivered_at AS valid_from, ')}
, starts AS (
  SELECT * FROM (SELECT * FROM numbered_products UNION ALL SELECT * FROM revised_products)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_code, valid_from ORDER BY number DESC) = 1
),
compared AS (
  SELECT *, (product_name, product_price, weight, category, "EAN", date_added, uuid, still_available, weight_class) AS vals FROM starts
),
changed AS (
  SELECT * FROM compared QUALIFY vals IS DISTINCT FROM LAG(vals) OVER (PARTITION BY product_code ORDER BY valid_from NULLS FIRST)
),
versions AS (
  SELECT product_code, ROW_NUMBER() OVER w AS version, valid_from, LEAD(valid_from) OVER w AS valid_to, LEAD(valid_from) OVER w IS NULL AS is_current,
         product_name, product_price, weight, category, "EAN", date_added, uuid, still_available, weight_class
  FROM changed WINDOW w AS (PARTITION BY product_code ORDER BY valid_from NULLS FIRST)
)
"""
