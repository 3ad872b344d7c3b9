"""Expected results of the jobs, stated as DuckDB SQL over the raw tables.

Each constant states, in plain SQL over views named like the raw tables
(``customers_data``, ``products_data``, ``sales_data``, ``stores_data``,
``campaigns_data``, ``returns_data``, ``slips_data``), what one job returns. The test suite runs these in DuckDB
and compares them with the Spark jobs, so the Spark plans are checked against an
independent, single-node formulation of the same rules. File order is the scan
order of a table (each table is one Parquet file).
"""

from __future__ import annotations

from tillroll.functions.missing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _text(col: str) -> str:
    """A stored text column with missing tokens as NULL."""
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _num(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def _missing(col: str, text: bool) -> str:
    if text:
        return f"({col} IS NULL OR {col} IN ({_TOKENS}))"
    return f"({col} IS NULL)"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _title(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '(\\p{{L}}+|\\P{{L}}+)'), "
        "lambda x: upper(x[1]) || lower(x[2:])), '')"
    )


def _cents(expr: str) -> str:
    return f"CAST(round(sum(CAST({expr} AS DECIMAL(38,6))), 2) AS DOUBLE)"


PLAIN_DECIMAL = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)"
ISO_DATE_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?)?"

RAW_SALES_COLUMNS = (
    "TransactionID, SaleDate, CustomerID, ProductID, StoreID, CampaignID, SaleAmount, DiscountPercent, PaymentMethod"
)


# ------------------------------------------------------------------ CTEs

PREPARED_CUSTOMERS_CTE = f"""
raw_c AS (
  SELECT row_number() OVER () AS pos, CustomerID AS customer_id, {_text('Name')} AS name,
         {_text('Region')} AS region, {_text('JoinDate')} AS join_date,
         {_num('LoyaltyPoints')} AS loyalty_points, {_text('EngagementStyle')} AS engagement_style
  FROM customers_data
),
first_c AS (
  SELECT * FROM raw_c QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY pos) = 1
),
filled_c AS (
  SELECT pos, customer_id, coalesce(name, '0') AS name, coalesce({_title(_trim('region'))}, '0') AS region,
         coalesce(join_date, '0') AS join_date, coalesce(loyalty_points, 0) AS loyalty_points,
         coalesce(engagement_style, '0') AS engagement_style
  FROM first_c
),
cap_c AS (SELECT quantile_cont(loyalty_points, 0.99) AS p FROM filled_c),
prepared_customers AS (
  SELECT customer_id, name, region, join_date, CAST(trunc(loyalty_points) AS BIGINT) AS loyalty_points,
         CASE lower({_trim('engagement_style')})
           WHEN 'mobile' THEN 'Mobile' WHEN 'tablet' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop'
           WHEN 'instore' THEN 'InStore' WHEN 'kiosk' THEN 'InStore' ELSE 'Unknown' END AS engagement_style,
         pos
  FROM filled_c, cap_c WHERE loyalty_points BETWEEN 0 AND p
)"""

PREPARED_PRODUCTS_CTE = f"""
raw_p AS (
  SELECT row_number() OVER () AS pos, ProductID AS product_id, {_text('ProductName')} AS product_name,
         {_text('Category')} AS category, {_num('UnitPrice')} AS unit_price, {_num('StockLevel')} AS stock_level,
         {_text('SupplierTier')} AS supplier_tier
  FROM products_data
),
first_p AS (
  SELECT * FROM raw_p QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY pos) = 1
),
filled_p AS (
  SELECT pos, product_id, coalesce(product_name, '0') AS product_name, coalesce(category, '0') AS category,
         CASE WHEN isinf(coalesce(unit_price, 0)) THEN 0 ELSE coalesce(unit_price, 0) END AS unit_price,
         trunc(CASE WHEN isinf(coalesce(stock_level, 0)) THEN 0 ELSE coalesce(stock_level, 0) END) AS stock_level,
         coalesce(supplier_tier, '0') AS supplier_tier
  FROM first_p
),
cap_p AS (SELECT quantile_cont(stock_level, 0.99) AS p FROM filled_p),
prepared_products AS (
  SELECT product_id, product_name, category, CAST(unit_price AS DOUBLE) AS unit_price,
         CAST(stock_level AS BIGINT) AS stock_level,
         CASE lower({_trim('supplier_tier')})
           WHEN 'basic' THEN 'Basic' WHEN 'preferred' THEN 'Preferred' WHEN 'premium' THEN 'Premium'
           ELSE 'Standard' END AS supplier_tier,
         pos
  FROM filled_p, cap_p WHERE stock_level BETWEEN 0 AND p
)"""

_SALES_MISSING = " OR ".join(
    [
        _missing("TransactionID", False),
        _missing("SaleDate", True),
        _missing("CustomerID", False),
        _missing("ProductID", False),
        _missing("StoreID", False),
        "(CampaignID IS NULL OR isnan(CampaignID))",
        _missing("SaleAmount", True),
        "(DiscountPercent IS NULL OR isnan(DiscountPercent))",
        _missing("PaymentMethod", True),
    ]
)

_PAYMENT_KEY = "lower(replace(PaymentMethod, ' ', ''))"
_PAYMENT_LABEL = (
    f"CASE {_PAYMENT_KEY} WHEN 'creditcard' THEN 'Credit Card' WHEN 'paypal' THEN 'PayPal' "
    "WHEN 'giftcard' THEN 'GiftCard' END"
)
_SALE_DATE = (
    f"coalesce(CASE WHEN regexp_full_match(SaleDate, '{ISO_DATE_TIME}') "
    "THEN CAST(try_strptime(substr(SaleDate, 1, 10), '%Y-%m-%d') AS DATE) END, "
    "CAST(try_strptime(SaleDate, '%m/%d/%Y') AS DATE), DATE '2025-05-04')"
)
_AMOUNT = f"CASE WHEN regexp_full_match(SaleAmount, '{PLAIN_DECIMAL}') THEN TRY_CAST(SaleAmount AS DOUBLE) END"

# One row per distinct stored sales row with its copies, first position and
# rule outcomes; the amount cap is applied in the next CTE.
SALES_RULES_CTE = f"""
raw_s AS (
  SELECT row_number() OVER () AS pos, {RAW_SALES_COLUMNS} FROM sales_data
),
distinct_s AS (
  SELECT {RAW_SALES_COLUMNS}, count(*) AS copies, min(pos) AS pos, bool_or({_SALES_MISSING}) AS missing
  FROM raw_s GROUP BY ALL
),
rules_s AS (
  SELECT *, {_SALE_DATE} AS p_date,
         NOT (CASE WHEN regexp_full_match(SaleDate, '{ISO_DATE_TIME}')
                   THEN try_strptime(substr(SaleDate, 1, 10), '%Y-%m-%d') END IS NOT NULL
              OR try_strptime(SaleDate, '%m/%d/%Y') IS NOT NULL) AS date_defaulted,
         coalesce(DiscountPercent BETWEEN 0 AND 100, false) AS discount_ok,
         abs({_AMOUNT}) AS p_amount,
         coalesce({_AMOUNT} = 0, false) AS zero_amount,
         CASE WHEN {_AMOUNT} = 0 THEN 100.0 ELSE DiscountPercent END AS p_discount,
         {_PAYMENT_LABEL} AS p_payment
  FROM distinct_s
),
cap_s AS (
  SELECT quantile_cont(p_amount, 0.99) AS p FROM rules_s
  WHERE NOT missing AND discount_ok AND p_amount IS NOT NULL
),
staged_s AS (
  SELECT rules_s.*,
         CASE WHEN missing THEN 'missing_field'
              WHEN NOT discount_ok THEN 'discount_out_of_range'
              WHEN p_amount IS NULL OR NOT (p_amount BETWEEN 0 AND p) THEN 'bad_or_outlying_amount'
              WHEN p_payment IS NULL THEN 'unknown_payment_method' END AS reason
  FROM rules_s, cap_s
)"""

PREPARED_SALES_CTE = (
    SALES_RULES_CTE
    + """,
prepared_sales AS (
  SELECT TransactionID AS transaction_id, p_date AS sale_date, CustomerID AS customer_id, ProductID AS product_id,
         StoreID AS store_id, CAST(CampaignID AS BIGINT) AS campaign_id, p_amount AS sale_amount,
         p_discount AS discount_percent, p_payment AS payment_method, pos
  FROM staged_s WHERE reason IS NULL
)"""
)

FACT_CTE = """
fact AS (
  SELECT transaction_id AS sale_id, customer_id, product_id, store_id, campaign_id, sale_amount, sale_date,
         discount_percent
  FROM prepared_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY pos) = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


WITH_CUSTOMERS = _with(PREPARED_CUSTOMERS_CTE)
WITH_PRODUCTS = _with(PREPARED_PRODUCTS_CTE)
WITH_SALES = _with(PREPARED_SALES_CTE)
WITH_FACT = _with(PREPARED_SALES_CTE, FACT_CTE)
WITH_FACT_CUSTOMERS = _with(PREPARED_SALES_CTE, FACT_CTE, PREPARED_CUSTOMERS_CTE)
WITH_FACT_PRODUCTS = _with(PREPARED_SALES_CTE, FACT_CTE, PREPARED_PRODUCTS_CTE)
WITH_ALL = _with(PREPARED_SALES_CTE, FACT_CTE, PREPARED_CUSTOMERS_CTE, PREPARED_PRODUCTS_CTE)

# --------------------------------------------------------------- queries

PREPARE_CUSTOMERS = WITH_CUSTOMERS + (
    "SELECT customer_id, name, region, join_date, loyalty_points, engagement_style FROM prepared_customers"
)

PREPARE_PRODUCTS = WITH_PRODUCTS + (
    "SELECT product_id, product_name, category, unit_price, stock_level, supplier_tier FROM prepared_products"
)

PREPARE_SALES = WITH_SALES + (
    "SELECT transaction_id, sale_date, customer_id, product_id, store_id, campaign_id, sale_amount, "
    "discount_percent, payment_method FROM prepared_sales"
)

LOAD_STAR_WAREHOUSE = WITH_FACT + (
    "SELECT sale_id, customer_id, product_id, store_id, campaign_id, sale_amount, sale_date, discount_percent FROM fact"
)

SALES_BY_STORE = WITH_FACT + f"""
SELECT s.region, s.store_id, s.store_name, {_cents('f.sale_amount')} AS total_sales
FROM fact f JOIN stores_data s ON f.store_id = s.store_id
GROUP BY s.region, s.store_id, s.store_name
ORDER BY s.region, total_sales DESC, s.store_id"""

SALES_BY_REGION_CAMPAIGN = WITH_FACT + f"""
SELECT s.region, c.campaign_name, {_cents('f.sale_amount')} AS total_sales
FROM fact f JOIN stores_data s ON f.store_id = s.store_id JOIN campaigns_data c ON f.campaign_id = c.campaign_id
GROUP BY s.region, c.campaign_name"""

STORE_RANK_WITHIN_REGION = WITH_FACT + f"""
, by_store AS (
  SELECT s.region, s.store_id, {_cents('f.sale_amount')} AS total_sales
  FROM fact f JOIN stores_data s ON f.store_id = s.store_id GROUP BY s.region, s.store_id
)
SELECT region, store_id, total_sales,
       CAST(rank() OVER (PARTITION BY region ORDER BY total_sales DESC) AS BIGINT) AS rank,
       total_sales / sum(total_sales) OVER (PARTITION BY region) AS share
FROM by_store"""

CUSTOMER_SALES_PROFILE = WITH_FACT_CUSTOMERS + f"""
SELECT f.customer_id, any_value(c.region) AS region, count(*) AS sales, {_cents('f.sale_amount')} AS total_sales,
       min(f.sale_date) AS first_sale, max(f.sale_date) AS last_sale, count(DISTINCT f.store_id) AS stores
FROM fact f LEFT JOIN prepared_customers c ON f.customer_id = c.customer_id
WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id"""

SALES_BY_CUSTOMER_REGION = WITH_FACT_CUSTOMERS + f"""
SELECT c.region, count(*) AS sales, count(DISTINCT f.customer_id) AS customers, {_cents('f.sale_amount')} AS total_sales
FROM fact f JOIN prepared_customers c ON f.customer_id = c.customer_id GROUP BY c.region"""

SALES_BY_JOIN_YEAR = WITH_FACT_CUSTOMERS + f"""
SELECT CAST(year(CASE WHEN regexp_full_match(c.join_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                      THEN CAST(try_strptime(c.join_date, '%Y-%m-%d') AS DATE) END) AS BIGINT) AS join_year,
       count(DISTINCT f.customer_id) AS customers, count(*) AS sales, {_cents('f.sale_amount')} AS total_sales
FROM fact f JOIN prepared_customers c ON f.customer_id = c.customer_id GROUP BY 1"""

SALES_BY_PRODUCT_CATEGORY = WITH_FACT_PRODUCTS + f"""
SELECT p.category, count(*) AS sales, {_cents('f.sale_amount')} AS total_sales, avg(f.sale_amount) AS avg_sale
FROM fact f JOIN prepared_products p ON f.product_id = p.product_id GROUP BY p.category"""

SALES_BY_PAYMENT_METHOD = WITH_SALES + f"""
, firsts AS (SELECT * FROM prepared_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY pos) = 1)
SELECT payment_method, count(*) AS sales, {_cents('sale_amount')} AS total_sales FROM firsts GROUP BY payment_method"""

MONTHLY_SALES_BY_STORE = WITH_FACT + f"""
SELECT store_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS sales,
       {_cents('sale_amount')} AS total_sales
FROM fact GROUP BY 1, 2"""

DAILY_SALES_TOTALS = WITH_FACT + f"""
SELECT sale_date, count(*) AS sales, count(DISTINCT customer_id) AS customers, {_cents('sale_amount')} AS total_sales
FROM fact GROUP BY sale_date"""

TOP_CUSTOMERS_BY_SALES = WITH_FACT + f"""
, per AS (
  SELECT customer_id, count(*) AS sales, {_cents('sale_amount')} AS total_sales
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id) AS BIGINT) AS rank, customer_id, sales, total_sales
FROM per ORDER BY total_sales DESC, customer_id LIMIT 100"""

TOP_PRODUCTS_BY_SALES = WITH_FACT_PRODUCTS + f"""
, per AS (
  SELECT product_id, count(*) AS sales, {_cents('sale_amount')} AS total_sales
  FROM fact WHERE product_id IS NOT NULL GROUP BY product_id
),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, product_id) AS BIGINT) AS rank, product_id, sales, total_sales
  FROM per ORDER BY total_sales DESC, product_id LIMIT 20
)
SELECT t.rank, t.product_id, p.product_name, t.sales, t.total_sales
FROM top t LEFT JOIN prepared_products p ON t.product_id = p.product_id ORDER BY t.rank"""

CAMPAIGN_SALES_IN_WINDOW = WITH_FACT + f"""
SELECT c.campaign_id, c.campaign_name,
       count(*) FILTER (WHERE f.sale_date BETWEEN c.start_date AND c.end_date) AS sales_inside,
       coalesce({_cents('CASE WHEN f.sale_date BETWEEN c.start_date AND c.end_date THEN f.sale_amount ELSE 0 END')}, 0)
         AS total_inside,
       count(*) FILTER (WHERE NOT (f.sale_date BETWEEN c.start_date AND c.end_date)) AS sales_outside,
       coalesce({_cents('CASE WHEN f.sale_date BETWEEN c.start_date AND c.end_date THEN 0 ELSE f.sale_amount END')}, 0)
         AS total_outside
FROM fact f JOIN campaigns_data c ON f.campaign_id = c.campaign_id GROUP BY c.campaign_id, c.campaign_name"""

DISCOUNT_SUMMARY_BY_STORE = WITH_FACT + """
SELECT store_id, count(*) AS sales, avg(discount_percent) AS mean_discount, max(discount_percent) AS max_discount,
       count(*) FILTER (WHERE discount_percent = 100) AS full_discount_sales
FROM fact GROUP BY store_id"""

SALE_AMOUNT_QUANTILES_BY_STORE = WITH_FACT + """
SELECT store_id, count(*) AS sales, quantile_cont(sale_amount, 0.5) AS median_amount,
       quantile_cont(sale_amount, 0.99) AS p99_amount
FROM fact GROUP BY store_id"""

SALES_WIDE_VIEW = WITH_ALL + """
SELECT f.sale_id, f.sale_date, f.sale_amount, f.discount_percent, f.customer_id, c.region AS customer_region,
       c.engagement_style, f.product_id, p.product_name, p.category, f.store_id, s.store_name,
       s.region AS store_region, f.campaign_id, k.campaign_name
FROM fact f
LEFT JOIN prepared_customers c ON f.customer_id = c.customer_id
LEFT JOIN prepared_products p ON f.product_id = p.product_id
LEFT JOIN stores_data s ON f.store_id = s.store_id
LEFT JOIN campaigns_data k ON f.campaign_id = k.campaign_id"""

ORPHAN_SALES = WITH_ALL + """
SELECT sale_id, 'customer_id' AS key_name, customer_id AS key_value FROM fact
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM prepared_customers)
UNION ALL
SELECT sale_id, 'product_id', product_id FROM fact
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM prepared_products)
UNION ALL
SELECT sale_id, 'store_id', store_id FROM fact
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores_data)
UNION ALL
SELECT sale_id, 'campaign_id', campaign_id FROM fact
WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns_data)"""

SALE_AMOUNT_SUMMARY = WITH_SALES + """
SELECT count(sale_amount) AS n, min(sale_amount) AS min_amount, max(sale_amount) AS max_amount,
       avg(sale_amount) AS mean_amount, stddev_samp(sale_amount) AS stddev_amount
FROM prepared_sales"""

SALE_AMOUNT_QUANTILES = WITH_SALES + """
, v AS (SELECT quantile_cont(sale_amount, [0.25, 0.5, 0.75, 0.9, 0.99]) AS vals FROM prepared_sales)
SELECT CAST(q AS DOUBLE) AS q, vals[i] AS value
FROM v, (VALUES (1, 0.25), (2, 0.5), (3, 0.75), (4, 0.9), (5, 0.99)) AS t(i, q)"""

EXTRACT_FIRST_DECIMAL_AMOUNT = f"""
SELECT TransactionID, {_text('SaleAmount')} AS SaleAmount,
       TRY_CAST(nullif(regexp_extract(regexp_replace({_text('SaleAmount')}, '[^0-9.]', '', 'g'),
                                      '([0-9]+\\.[0-9]+)', 1), '') AS DOUBLE) AS amount
FROM sales_data"""

NORMALIZE_PAYMENT_CASE = f"""
SELECT TransactionID, {_text('SaleDate')} AS SaleDate, CustomerID, ProductID, StoreID, {_num('CampaignID')} AS CampaignID,
       {_text('SaleAmount')} AS SaleAmount, {_num('DiscountPercent')} AS DiscountPercent,
       lower({_trim(_text('PaymentMethod'))}) AS PaymentMethod
FROM sales_data"""

_RAW_PRODUCTS_NULLED = f"""
raw_products AS (
  SELECT ProductID AS product_id, {_text('ProductName')} AS product_name, {_text('Category')} AS category,
         {_num('UnitPrice')} AS unit_price, {_num('StockLevel')} AS stock_level,
         {_text('SupplierTier')} AS supplier_tier
  FROM products_data
)"""

FILTER_STOCK_SIGMA = _with(_RAW_PRODUCTS_NULLED) + """
, bounds AS (SELECT avg(stock_level) AS m, stddev_samp(stock_level) AS s FROM raw_products)
SELECT product_id, product_name, category, unit_price, stock_level, supplier_tier
FROM raw_products, bounds WHERE stock_level BETWEEN m - 3 * s AND m + 3 * s"""

FILL_STOCK_MEDIAN = _with(_RAW_PRODUCTS_NULLED) + """
, med AS (SELECT quantile_cont(stock_level, 0.5) AS m FROM raw_products)
SELECT product_id, product_name, category, unit_price, coalesce(stock_level, m) AS stock_level, supplier_tier
FROM raw_products, med"""

FILL_TIER_MODE = _with(_RAW_PRODUCTS_NULLED) + """
, top AS (
  SELECT supplier_tier AS t FROM raw_products WHERE supplier_tier IS NOT NULL
  GROUP BY supplier_tier ORDER BY count(*) DESC, supplier_tier LIMIT 1
)
SELECT product_id, product_name, category, unit_price, stock_level,
       coalesce(supplier_tier, (SELECT t FROM top)) AS supplier_tier
FROM raw_products"""

CLEAN_PRODUCT_VALUES = _with(_RAW_PRODUCTS_NULLED) + f"""
, titled AS (
  SELECT *, {_title(_trim('supplier_tier'))} AS t FROM raw_products
)
SELECT product_id, product_name, category, unit_price, CAST(trunc(stock_level) AS BIGINT) AS stock_level,
       CASE WHEN t = 'Unknown' THEN 'Standard'
            WHEN t IN ('Basic', 'Preferred', 'Premium', 'Standard') THEN t ELSE 'Standard' END AS supplier_tier
FROM titled WHERE stock_level >= 0"""

DISTINCT_CATEGORIES = f"""
SELECT DISTINCT Category AS category FROM products_data WHERE NOT {_missing('Category', True)}"""

REGION_VALUE_COUNTS = f"""
SELECT Region AS region, count(*) AS n FROM customers_data WHERE NOT {_missing('Region', True)}
GROUP BY Region ORDER BY n DESC, region"""

LOYALTY_SUMMARY_BY_REGION = WITH_CUSTOMERS + """
SELECT region, count(*) AS customers, avg(loyalty_points) AS mean_points, max(loyalty_points) AS max_points,
       count(*) FILTER (WHERE loyalty_points = 0) AS zero_points
FROM prepared_customers GROUP BY region"""

ENGAGEMENT_MIX_BY_REGION = WITH_CUSTOMERS + """
SELECT region, engagement_style, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM prepared_customers GROUP BY region, engagement_style"""

MOST_COMMON_REGION = WITH_CUSTOMERS + """
SELECT region, count(*) AS n FROM prepared_customers GROUP BY region ORDER BY n DESC, region LIMIT 1"""

STOCK_BY_SUPPLIER_TIER = WITH_PRODUCTS + """
SELECT supplier_tier, count(*) AS products, CAST(sum(stock_level) AS BIGINT) AS total_stock,
       avg(unit_price) AS mean_price
FROM prepared_products GROUP BY supplier_tier"""

MEAN_PRICE_BY_CATEGORY = WITH_PRODUCTS + """
SELECT category, count(*) AS n, avg(unit_price) AS mean_price FROM prepared_products GROUP BY category"""

SCAN_CUSTOMERS_LENIENT = f"""
SELECT CustomerID, {_text('Name')} AS Name, {_text('Region')} AS Region, {_text('JoinDate')} AS JoinDate,
       LoyaltyPoints, {_text('EngagementStyle')} AS EngagementStyle
FROM customers_data"""

RESTORE_RAW_CUSTOMERS = f"""
SELECT CustomerID, {_text('Name')} AS Name, {_text('Region')} AS Region, {_text('JoinDate')} AS JoinDate
FROM customers_data"""

RESTORE_RAW_PRODUCTS = f"""
SELECT ProductID, {_text('ProductName')} AS ProductName, {_text('Category')} AS Category, UnitPrice
FROM products_data"""

RESTORE_RAW_SALES = f"""
SELECT TransactionID, {_text('SaleDate')} AS SaleDate, CustomerID, ProductID, StoreID, CampaignID,
       {_text('SaleAmount')} AS SaleAmount
FROM sales_data"""

HEAD_SALES_ROWS = f"""
SELECT CAST(row_number() OVER () AS BIGINT) AS position, {RAW_SALES_COLUMNS} FROM sales_data LIMIT 5"""

DUPLICATE_CUSTOMERS = """
WITH raw AS (SELECT row_number() OVER () AS pos, * FROM customers_data),
numbered AS (
  SELECT *, count(*) OVER (PARTITION BY CustomerID) AS n,
         CAST(row_number() OVER (PARTITION BY CustomerID ORDER BY pos) AS BIGINT) AS occurrence
  FROM raw
)
SELECT CustomerID, Name, Region, JoinDate, LoyaltyPoints, EngagementStyle, occurrence FROM numbered WHERE n > 1"""

CHECK_PRIMARY_KEYS = """
SELECT 'customers_data' AS table_name, CustomerID AS key_value, count(*) AS row_count FROM customers_data
GROUP BY CustomerID HAVING count(*) > 1 OR CustomerID IS NULL
UNION ALL
SELECT 'products_data', ProductID, count(*) FROM products_data
GROUP BY ProductID HAVING count(*) > 1 OR ProductID IS NULL
UNION ALL
SELECT 'sales_data', TransactionID, count(*) FROM sales_data
GROUP BY TransactionID HAVING count(*) > 1 OR TransactionID IS NULL
UNION ALL
SELECT 'stores_data', store_id, count(*) FROM stores_data GROUP BY store_id HAVING count(*) > 1 OR store_id IS NULL
UNION ALL
SELECT 'campaigns_data', campaign_id, count(*) FROM campaigns_data
GROUP BY campaign_id HAVING count(*) > 1 OR campaign_id IS NULL"""

DUPLICATE_KEY_COUNTS = """
SELECT 'customers_data' AS table_name, count(*) AS rows,
       count(*) - count(DISTINCT CustomerID) - (CASE WHEN count(*) > count(CustomerID) THEN 1 ELSE 0 END) AS extra_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_data)) AS extra_identical_rows
FROM customers_data
UNION ALL
SELECT 'products_data', count(*),
       count(*) - count(DISTINCT ProductID) - (CASE WHEN count(*) > count(ProductID) THEN 1 ELSE 0 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products_data))
FROM products_data
UNION ALL
SELECT 'sales_data', count(*),
       count(*) - count(DISTINCT TransactionID) - (CASE WHEN count(*) > count(TransactionID) THEN 1 ELSE 0 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_data))
FROM sales_data"""


def _missing_counts_for(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, text in columns:
        empty = f"count(*) FILTER (WHERE {name} = '')" if text else "0"
        miss = _missing(name, True) if text else f"({name} IS NULL OR isnan(CAST({name} AS DOUBLE)))"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) FILTER (WHERE {miss}) AS missing_cells, "
            f"CAST({empty} AS BIGINT) AS empty_cells, count(*) AS rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _present_for(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for i, (name, sql_type) in enumerate(columns):
        text = sql_type == "STRING"
        miss = _missing(name, True) if text else f"({name} IS NULL OR isnan(CAST({name} AS DOUBLE)))"
        parts.append(
            f"SELECT '{table}' AS table_name, CAST({i + 1} AS BIGINT) AS position, '{name}' AS column_name, "
            f"'{sql_type}' AS data_type, count(*) FILTER (WHERE NOT {miss}) AS present, count(*) AS rows FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


_FEED_COLUMNS = {
    "customers_data": [
        ("CustomerID", "BIGINT"),
        ("Name", "STRING"),
        ("Region", "STRING"),
        ("JoinDate", "STRING"),
        ("LoyaltyPoints", "DOUBLE"),
        ("EngagementStyle", "STRING"),
    ],
    "products_data": [
        ("ProductID", "BIGINT"),
        ("ProductName", "STRING"),
        ("Category", "STRING"),
        ("UnitPrice", "DOUBLE"),
        ("StockLevel", "DOUBLE"),
        ("SupplierTier", "STRING"),
    ],
    "sales_data": [
        ("TransactionID", "BIGINT"),
        ("SaleDate", "STRING"),
        ("CustomerID", "BIGINT"),
        ("ProductID", "BIGINT"),
        ("StoreID", "BIGINT"),
        ("CampaignID", "DOUBLE"),
        ("SaleAmount", "STRING"),
        ("DiscountPercent", "DOUBLE"),
        ("PaymentMethod", "STRING"),
    ],
}

MISSING_COUNTS = "\nUNION ALL\n".join(
    _missing_counts_for(t, [(n, ty == "STRING") for n, ty in cols]) for t, cols in _FEED_COLUMNS.items()
)

COLUMN_INFO = "\nUNION ALL\n".join(_present_for(t, cols) for t, cols in _FEED_COLUMNS.items())

QUARANTINE_BAD_SALES = _with(SALES_RULES_CTE) + f"""
, expanded AS (
  SELECT {RAW_SALES_COLUMNS}, 'missing_field' AS reason FROM staged_s, range(copies) WHERE missing
  UNION ALL
  SELECT {RAW_SALES_COLUMNS}, 'duplicate_row' FROM staged_s, range(copies - 1) WHERE NOT missing
  UNION ALL
  SELECT {RAW_SALES_COLUMNS}, reason FROM staged_s WHERE NOT missing AND reason IS NOT NULL
)
SELECT * FROM expanded"""

SALES_STEP_AUDIT = _with(SALES_RULES_CTE) + """
, c AS (
  SELECT sum(copies) AS read,
         sum(CASE WHEN missing THEN copies ELSE 0 END) AS missing_dropped,
         sum(CASE WHEN NOT missing THEN copies - 1 ELSE 0 END) AS duplicates_dropped,
         count(*) FILTER (WHERE NOT missing AND date_defaulted) AS dates_defaulted,
         count(*) FILTER (WHERE reason = 'discount_out_of_range') AS discount_dropped,
         count(*) FILTER (WHERE NOT missing AND discount_ok AND zero_amount) AS zero_amount_repaired,
         count(*) FILTER (WHERE reason = 'bad_or_outlying_amount') AS amount_dropped,
         count(*) FILTER (WHERE reason = 'unknown_payment_method') AS payment_dropped,
         count(*) FILTER (WHERE reason IS NULL) AS written
  FROM staged_s
)
SELECT step, CAST(rows_affected AS BIGINT) AS rows_affected FROM c
UNPIVOT (rows_affected FOR step IN (read, missing_dropped, duplicates_dropped, dates_defaulted, discount_dropped,
                                    zero_amount_repaired, amount_dropped, payment_dropped, written))"""

PAYMENT_METHOD_DROP_REPORT = _with(SALES_RULES_CTE) + """
SELECT PaymentMethod AS payment_method, any_value(p_payment) AS label, count(*) AS rows
FROM staged_s WHERE reason IS NULL OR reason = 'unknown_payment_method' GROUP BY PaymentMethod"""

PREPARATION_YIELD = _with(PREPARED_CUSTOMERS_CTE, PREPARED_PRODUCTS_CTE, PREPARED_SALES_CTE) + """
, y AS (
  SELECT 'customers_data' AS table_name, (SELECT count(*) FROM customers_data) AS raw_rows,
         (SELECT count(*) FROM prepared_customers) AS prepared_rows
  UNION ALL
  SELECT 'products_data', (SELECT count(*) FROM products_data), (SELECT count(*) FROM prepared_products)
  UNION ALL
  SELECT 'sales_data', (SELECT count(*) FROM sales_data), (SELECT count(*) FROM prepared_sales)
)
SELECT table_name, raw_rows, prepared_rows, prepared_rows / raw_rows AS kept_share FROM y"""

_NUMERIC_SALES = [
    "transaction_id",
    "customer_id",
    "product_id",
    "store_id",
    "campaign_id",
    "sale_amount",
    "discount_percent",
]


def _describe() -> str:
    parts = []
    for c in _NUMERIC_SALES + ["sale_date"]:
        v = f"CAST({c} AS DOUBLE)" if c != "sale_date" else "CAST(date_diff('day', DATE '1970-01-01', sale_date) AS DOUBLE)"
        stats = [
            ("count", f"CAST(count({v}) AS DOUBLE)"),
            ("mean", f"avg({v})"),
            ("min", f"min({v})"),
            ("q25", f"quantile_cont({v}, 0.25)"),
            ("q50", f"quantile_cont({v}, 0.5)"),
            ("q75", f"quantile_cont({v}, 0.75)"),
            ("max", f"max({v})"),
        ]
        if c != "sale_date":
            stats.append(("std", f"stddev_samp({v})"))
        for name, expr in stats:
            parts.append(
                f"SELECT '{c}' AS column_name, '{name}' AS statistic, {expr} AS value, CAST(NULL AS VARCHAR) AS text "
                "FROM prepared_sales"
            )
    parts.append(
        "SELECT 'payment_method', 'count', CAST(count(payment_method) AS DOUBLE), NULL FROM prepared_sales"
    )
    parts.append(
        "SELECT 'payment_method', 'unique', CAST(count(DISTINCT payment_method) AS DOUBLE), NULL FROM prepared_sales"
    )
    parts.append(
        "SELECT 'payment_method', 'top', NULL, (SELECT payment_method FROM prepared_sales GROUP BY 1 "
        "ORDER BY count(*) DESC, 1 LIMIT 1)"
    )
    parts.append(
        "SELECT 'payment_method', 'freq', (SELECT CAST(count(*) AS DOUBLE) FROM prepared_sales GROUP BY payment_method "
        "ORDER BY count(*) DESC, payment_method LIMIT 1), NULL"
    )
    return WITH_SALES + "\nUNION ALL\n".join(parts)


DESCRIBE_COLUMNS = _describe()

# Ingest rules without the quantile cut, first accepted row per transaction.
STREAM_SALES_INGEST = f"""
WITH raw_s AS (SELECT row_number() OVER () AS pos, * FROM sales_data),
checked AS (
  SELECT pos, TransactionID AS sale_id, {_SALE_DATE} AS sale_date, CustomerID AS customer_id, ProductID AS product_id,
         StoreID AS store_id, CAST(CampaignID AS BIGINT) AS campaign_id, abs({_AMOUNT}) AS sale_amount,
         CASE WHEN {_AMOUNT} = 0 THEN 100.0 ELSE DiscountPercent END AS discount_percent,
         {_PAYMENT_LABEL} AS payment_method
  FROM raw_s
  WHERE NOT ({_SALES_MISSING}) AND DiscountPercent BETWEEN 0 AND 100 AND {_AMOUNT} IS NOT NULL
    AND {_PAYMENT_LABEL} IS NOT NULL
)
SELECT sale_id, sale_date, customer_id, product_id, store_id, campaign_id, sale_amount, discount_percent, payment_method
FROM checked QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY pos) = 1"""

STREAM_SALES_BY_STORE = f"""
WITH ingested AS ({STREAM_SALES_INGEST})
SELECT i.store_id, any_value(s.store_name) AS store_name, count(*) AS sales, {_cents('i.sale_amount')} AS total_sales
FROM ingested i LEFT JOIN stores_data s ON i.store_id = s.store_id GROUP BY i.store_id"""

RERUN_WAREHOUSE_LOAD = _with(PREPARED_CUSTOMERS_CTE, PREPARED_PRODUCTS_CTE, PREPARED_SALES_CTE) + """
SELECT 'customer' AS table_name, (SELECT count(*) FROM prepared_customers) AS row_count
UNION ALL SELECT 'product', (SELECT count(*) FROM prepared_products)
UNION ALL SELECT 'store', (SELECT count(*) FROM stores_data)
UNION ALL SELECT 'campaign', (SELECT count(*) FROM campaigns_data)
UNION ALL SELECT 'sale', (SELECT count(DISTINCT transaction_id) FROM prepared_sales)"""

RECREATE_SALE_TABLE = WITH_SALES + """
SELECT transaction_id, count(*) AS row_count FROM prepared_sales
GROUP BY transaction_id HAVING count(*) > 1 OR transaction_id IS NULL"""

EXPORT_PREPARED_CSV = PREPARE_CUSTOMERS

SALES_BY_STORE_AND_PAYMENT_METHOD = WITH_SALES + f"""
, firsts AS (SELECT * FROM prepared_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY pos) = 1)
SELECT f.store_id, any_value(s.store_name) AS store_name, any_value(s.region) AS region, f.payment_method,
       count(*) AS sales, {_cents('f.sale_amount')} AS total_sales
FROM firsts f LEFT JOIN stores_data s ON f.store_id = s.store_id GROUP BY f.store_id, f.payment_method"""

CUSTOMER_FIRST_PURCHASE_COHORT = WITH_FACT + f"""
, per AS (
  SELECT customer_id, min(sale_date) AS first_sale, count(*) AS n, sum(CAST(sale_amount AS DECIMAL(38,6))) AS amount
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(date_trunc('month', first_sale) AS DATE) AS cohort_month, count(*) AS customers, sum(n) AS sales,
       CAST(round(sum(amount), 2) AS DOUBLE) AS total_sales
FROM per GROUP BY 1"""

UNPARSED_SALE_DATES = f"""
SELECT SaleDate AS sale_date_text, count(*) AS rows FROM sales_data
WHERE NOT {_missing('SaleDate', True)}
  AND CASE WHEN regexp_full_match(SaleDate, '{ISO_DATE_TIME}')
           THEN try_strptime(substr(SaleDate, 1, 10), '%Y-%m-%d') END IS NULL
  AND try_strptime(SaleDate, '%m/%d/%Y') IS NULL
GROUP BY SaleDate"""

LATE_ARRIVING_SALES = f"""
WITH raw_s AS (SELECT row_number() OVER () AS pos, * FROM sales_data),
dated AS (
  SELECT pos, StoreID AS store_id,
         CASE WHEN NOT {_missing('SaleDate', True)} THEN
           coalesce(CASE WHEN regexp_full_match(SaleDate, '{ISO_DATE_TIME}')
                         THEN CAST(try_strptime(substr(SaleDate, 1, 10), '%Y-%m-%d') AS DATE) END,
                    CAST(try_strptime(SaleDate, '%m/%d/%Y') AS DATE)) END AS d
  FROM raw_s
),
seen AS (
  SELECT store_id, d, max(d) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hwm
  FROM dated WHERE d IS NOT NULL
),
flagged AS (SELECT *, hwm IS NOT NULL AND date_diff('day', d, hwm) > 7 AS late FROM seen)
SELECT store_id, count(*) AS sales, count(*) FILTER (WHERE late) AS late_sales,
       count(*) FILTER (WHERE late) / count(*) AS late_share,
       CAST(max(CASE WHEN late THEN date_diff('day', d, hwm) END) AS BIGINT) AS max_days_late
FROM flagged GROUP BY store_id"""

REGION_SPELLING_REPORT = f"""
SELECT Region AS spelling, {_title(_trim('Region'))} AS standard, count(*) AS rows
FROM customers_data WHERE NOT {_missing('Region', True)} GROUP BY Region"""

ENGAGEMENT_STYLE_MAPPING_REPORT = f"""
SELECT EngagementStyle AS spelling,
       CASE lower({_trim('EngagementStyle')})
         WHEN 'mobile' THEN 'Mobile' WHEN 'tablet' THEN 'Mobile' WHEN 'desktop' THEN 'Desktop'
         WHEN 'instore' THEN 'InStore' WHEN 'kiosk' THEN 'InStore' ELSE 'Unknown' END AS standard,
       count(*) AS rows
FROM customers_data WHERE NOT {_missing('EngagementStyle', True)} GROUP BY EngagementStyle"""

SUPPLIER_TIER_MAPPING_REPORT = f"""
SELECT SupplierTier AS spelling,
       CASE lower({_trim('SupplierTier')})
         WHEN 'basic' THEN 'Basic' WHEN 'preferred' THEN 'Preferred' WHEN 'premium' THEN 'Premium'
         ELSE 'Standard' END AS standard,
       count(*) AS rows
FROM products_data WHERE NOT {_missing('SupplierTier', True)} GROUP BY SupplierTier"""

CUSTOMER_PREPARATION_AUDIT = WITH_CUSTOMERS + """
, c AS (
  SELECT (SELECT count(*) FROM customers_data) AS read,
         (SELECT count(*) FROM customers_data) - (SELECT count(*) FROM first_c) AS duplicates_dropped,
         (SELECT count(*) FROM first_c WHERE loyalty_points IS NULL) AS points_filled,
         (SELECT count(*) FROM filled_c, cap_c WHERE NOT (loyalty_points BETWEEN 0 AND p)) AS points_dropped,
         (SELECT count(*) FROM prepared_customers WHERE engagement_style = 'Unknown') AS styles_unknown,
         (SELECT count(*) FROM prepared_customers) AS written
)
SELECT step, CAST(rows_affected AS BIGINT) AS rows_affected FROM c
UNPIVOT (rows_affected FOR step IN (read, duplicates_dropped, points_filled, points_dropped, styles_unknown, written))"""

PRODUCT_PREPARATION_AUDIT = WITH_PRODUCTS + """
, c AS (
  SELECT (SELECT count(*) FROM products_data) AS read,
         (SELECT count(*) FROM products_data) - (SELECT count(*) FROM first_p) AS duplicates_dropped,
         (SELECT count(*) FROM first_p WHERE stock_level IS NULL) AS stock_filled,
         (SELECT count(*) FROM first_p WHERE isinf(unit_price) OR isinf(stock_level)) AS infinite_repaired,
         (SELECT count(*) FROM filled_p, cap_p WHERE NOT (stock_level BETWEEN 0 AND p)) AS stock_dropped,
         (SELECT count(*) FROM prepared_products WHERE supplier_tier = 'Standard') AS tiers_standard,
         (SELECT count(*) FROM prepared_products) AS written
)
SELECT step, CAST(rows_affected AS BIGINT) AS rows_affected FROM c
UNPIVOT (rows_affected FOR step IN (read, duplicates_dropped, stock_filled, infinite_repaired, stock_dropped,
                                    tiers_standard, written))"""

SALES_CUBE = WITH_FACT_PRODUCTS + f"""
, placed AS (
  SELECT s.region, p.category, CAST(date_trunc('month', f.sale_date) AS DATE) AS month, f.sale_amount
  FROM fact f LEFT JOIN stores_data s ON f.store_id = s.store_id LEFT JOIN prepared_products p ON f.product_id = p.product_id
)
SELECT region, category, month, grouping(region) = 1 AS all_regions, grouping(category) = 1 AS all_categories,
       grouping(month) = 1 AS all_months, count(*) AS sales, {_cents('sale_amount')} AS total_sales
FROM placed GROUP BY CUBE (region, category, month)"""

CUSTOMER_HISTORY = f"""
WITH rows AS (
  SELECT row_number() OVER () AS pos, CustomerID AS customer_id, {_text('Name')} AS name, {_text('Region')} AS region,
         {_text('JoinDate')} AS join_date, {_num('LoyaltyPoints')} AS loyalty_points, {_text('EngagementStyle')} AS engagement_style
  FROM customers_data
),
compared AS (
  SELECT *, row_number() OVER w = 1
         OR name IS DISTINCT FROM lag(name) OVER w OR region IS DISTINCT FROM lag(region) OVER w
         OR join_date IS DISTINCT FROM lag(join_date) OVER w OR loyalty_points IS DISTINCT FROM lag(loyalty_points) OVER w
         OR engagement_style IS DISTINCT FROM lag(engagement_style) OVER w AS begins
  FROM rows WINDOW w AS (PARTITION BY customer_id ORDER BY pos)
)
SELECT customer_id, name, region, join_date, loyalty_points, engagement_style,
       row_number() OVER (PARTITION BY customer_id ORDER BY pos) AS version,
       lead(pos) OVER (PARTITION BY customer_id ORDER BY pos) IS NULL AS is_current
FROM compared WHERE begins"""

CUSTOMER_RFM_SCORES = WITH_FACT + f"""
, measures AS (
  SELECT customer_id, date_diff('day', max(sale_date), (SELECT max(sale_date) FROM fact WHERE customer_id IS NOT NULL)) AS recency_days,
         count(*) AS sales, {_cents('sale_amount')} AS total_sales
  FROM fact WHERE customer_id IS NOT NULL GROUP BY customer_id
),
worse AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency_days DESC) - 1 AS r,
         rank() OVER (ORDER BY sales) - 1 AS f, rank() OVER (ORDER BY total_sales) - 1 AS m
  FROM measures
)
SELECT customer_id, recency_days, sales, total_sales, 1 + 5 * r // n AS recency_score, 1 + 5 * f // n AS frequency_score,
       1 + 5 * m // n AS money_score
FROM worse"""

PRODUCT_ABC_CLASSES = WITH_FACT + """
, totals AS (
  SELECT product_id, CAST(round(sum(CAST(sale_amount AS DECIMAL(38,6))) * 100) AS BIGINT) AS cents
  FROM fact WHERE product_id IS NOT NULL GROUP BY product_id
),
ranked AS (
  SELECT *, row_number() OVER w AS rank, sum(cents) OVER w AS upto, sum(cents) OVER () AS whole
  FROM totals WINDOW w AS (ORDER BY cents DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT product_id, cents / 100 AS total_sales, rank, CASE WHEN whole > 0 THEN upto / whole END AS cumulative_share,
       CASE WHEN 100 * (upto - cents) < 80 * whole THEN 'A' WHEN 100 * (upto - cents) < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

DATE_DIMENSION = WITH_FACT + """
, days AS (
  SELECT CAST(unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)) AS DATE) AS day FROM fact
)
SELECT day, strftime(day, '%Y-%m-%d') AS iso_date, year(day) AS year, quarter(day) AS quarter, month(day) AS month,
       isodow(day) AS day_of_week,
       (SELECT count(*) FROM campaigns_data c WHERE day BETWEEN c.start_date AND c.end_date) AS campaigns
FROM days"""

REFUNDS_BY_STORE = WITH_FACT + f"""
, valid AS (
  SELECT *, row_number() OVER (PARTITION BY ReturnID ORDER BY pos) AS nth
  FROM (SELECT row_number() OVER () AS pos, * FROM returns_data) WHERE RefundAmount > 0 AND isfinite(RefundAmount)
),
per_sale AS (
  SELECT TransactionID, count(*) AS refunds, sum(CAST(RefundAmount AS DECIMAL(38,6))) AS refunded FROM valid WHERE nth = 1 GROUP BY 1
)
SELECT store_id, count(*) AS sales, {_cents('sale_amount')} AS total_sales, count(refunds) AS refunded_sales,
       CAST(coalesce(sum(refunds), 0) AS BIGINT) AS refunds, CAST(round(coalesce(sum(refunded), 0), 2) AS DOUBLE) AS total_refunded,
       CAST(round(sum(CAST(sale_amount AS DECIMAL(38,6))) - coalesce(sum(refunded), 0), 2) AS DOUBLE) AS net_sales
FROM fact LEFT JOIN per_sale ON sale_id = TransactionID GROUP BY store_id"""

SALE_PRICE_CHECK = """
WITH prices AS (
  SELECT ProductID, UnitPrice FROM (SELECT row_number() OVER () AS pos, * FROM products_data)
  QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY pos) = 1
),
priced AS (
  SELECT s.*, p.UnitPrice, CAST(s.SaleAmount AS DECIMAL(18,4)) AS amount, CAST(p.UnitPrice AS DECIMAL(18,4)) * CAST(s.Quantity AS DECIMAL(9,0)) AS expected
  FROM slips_data s JOIN (SELECT * FROM prices WHERE UnitPrice > 0 AND isfinite(UnitPrice)) p USING (ProductID)
  WHERE isfinite(s.SaleAmount) AND s.Quantity >= 1
)
SELECT SlipID, SaleDate, StoreID, ProductID, Quantity, SaleAmount, UnitPrice, SaleAmount / (UnitPrice * Quantity) AS ratio
FROM priced WHERE amount > 2 * expected OR 2 * amount < expected"""

_SALE = "sale_id, customer_id, product_id, store_id, campaign_id, sale_amount, sale_date, discount_percent"

APPLY_SALES_CORRECTIONS = WITH_SALES + f"""
SELECT {_SALE} FROM (SELECT transaction_id AS sale_id, * FROM prepared_sales)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY pos DESC) = 1"""

FORGET_INACTIVE_CUSTOMERS = WITH_FACT_CUSTOMERS + """
, activity AS (
  SELECT customer_id, sale_date AS day FROM fact
  UNION ALL
  SELECT customer_id, CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN CAST(try_strptime(join_date, '%Y-%m-%d') AS DATE) END FROM prepared_customers
),
inactive AS (
  SELECT customer_id FROM activity GROUP BY customer_id HAVING max(day) < (SELECT max(sale_date) FROM fact) - 365
)
SELECT sale_id, CASE WHEN customer_id NOT IN (SELECT customer_id FROM inactive WHERE customer_id IS NOT NULL) THEN customer_id END AS customer_id,
       product_id, store_id, campaign_id, sale_amount, sale_date, discount_percent
FROM fact"""

STREAM_REFUND_ALERTS = WITH_FACT + """
, counting AS (
  SELECT * FROM (SELECT row_number() OVER () AS pos, * FROM returns_data) WHERE RefundAmount > 0 AND isfinite(RefundAmount)
  QUALIFY row_number() OVER (PARTITION BY ReturnID ORDER BY pos) = 1
),
summed AS (
  SELECT ReturnID AS return_id, sale_id, store_id, RefundAmount AS refund_amount, sale_amount,
         round(sum(CAST(RefundAmount AS DECIMAL(38,6))) OVER (PARTITION BY sale_id ORDER BY counting.pos), 2) AS refunded
  FROM counting JOIN fact ON sale_id = TransactionID
)
SELECT return_id, sale_id, store_id, refund_amount, CAST(refunded AS DOUBLE) AS refunded_so_far, sale_amount
FROM summed WHERE refunded > round(CAST(sale_amount AS DECIMAL(38,6)), 2)"""

PRODUCTS_BOUGHT_TOGETHER = WITH_FACT + """
, bought AS (SELECT DISTINCT customer_id, product_id FROM fact WHERE product_id IS NOT NULL AND customer_id <> 100000),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS common
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT p.product_id, companion_id,
       row_number() OVER (PARTITION BY p.product_id ORDER BY common * common / o.n DESC, companion_id) AS rank,
       common AS common_buyers, common / sqrt(t.n * o.n) AS similarity
FROM pairs p JOIN buyers t ON t.product_id = p.product_id JOIN buyers o ON o.product_id = companion_id
QUALIFY rank <= 10"""

# Job name -> SQL stating its expected result.
EXPECTED_SQL: dict[str, str] = {
    "prepare_customers": PREPARE_CUSTOMERS,
    "prepare_products": PREPARE_PRODUCTS,
    "prepare_sales": PREPARE_SALES,
    "load_star_warehouse": LOAD_STAR_WAREHOUSE,
    "sales_by_store": SALES_BY_STORE,
    "sales_by_region_campaign": SALES_BY_REGION_CAMPAIGN,
    "store_rank_within_region": STORE_RANK_WITHIN_REGION,
    "customer_sales_profile": CUSTOMER_SALES_PROFILE,
    "sales_by_customer_region": SALES_BY_CUSTOMER_REGION,
    "sales_by_join_year": SALES_BY_JOIN_YEAR,
    "sales_by_product_category": SALES_BY_PRODUCT_CATEGORY,
    "sales_by_payment_method": SALES_BY_PAYMENT_METHOD,
    "monthly_sales_by_store": MONTHLY_SALES_BY_STORE,
    "daily_sales_totals": DAILY_SALES_TOTALS,
    "top_customers_by_sales": TOP_CUSTOMERS_BY_SALES,
    "top_products_by_sales": TOP_PRODUCTS_BY_SALES,
    "campaign_sales_in_window": CAMPAIGN_SALES_IN_WINDOW,
    "discount_summary_by_store": DISCOUNT_SUMMARY_BY_STORE,
    "sale_amount_quantiles_by_store": SALE_AMOUNT_QUANTILES_BY_STORE,
    "sales_wide_view": SALES_WIDE_VIEW,
    "orphan_sales": ORPHAN_SALES,
    "sale_amount_summary": SALE_AMOUNT_SUMMARY,
    "sale_amount_quantiles": SALE_AMOUNT_QUANTILES,
    "extract_first_decimal_amount": EXTRACT_FIRST_DECIMAL_AMOUNT,
    "normalize_payment_case": NORMALIZE_PAYMENT_CASE,
    "filter_stock_sigma": FILTER_STOCK_SIGMA,
    "fill_stock_median": FILL_STOCK_MEDIAN,
    "fill_tier_mode": FILL_TIER_MODE,
    "clean_product_values": CLEAN_PRODUCT_VALUES,
    "distinct_categories": DISTINCT_CATEGORIES,
    "region_value_counts": REGION_VALUE_COUNTS,
    "loyalty_summary_by_region": LOYALTY_SUMMARY_BY_REGION,
    "engagement_mix_by_region": ENGAGEMENT_MIX_BY_REGION,
    "most_common_region": MOST_COMMON_REGION,
    "stock_by_supplier_tier": STOCK_BY_SUPPLIER_TIER,
    "mean_price_by_category": MEAN_PRICE_BY_CATEGORY,
    "scan_customers_lenient": SCAN_CUSTOMERS_LENIENT,
    "restore_raw_customers": RESTORE_RAW_CUSTOMERS,
    "restore_raw_products": RESTORE_RAW_PRODUCTS,
    "restore_raw_sales": RESTORE_RAW_SALES,
    "head_sales_rows": HEAD_SALES_ROWS,
    "duplicate_customers": DUPLICATE_CUSTOMERS,
    "check_primary_keys": CHECK_PRIMARY_KEYS,
    "duplicate_key_counts": DUPLICATE_KEY_COUNTS,
    "missing_counts": MISSING_COUNTS,
    "column_info": COLUMN_INFO,
    "quarantine_bad_sales": QUARANTINE_BAD_SALES,
    "sales_step_audit": SALES_STEP_AUDIT,
    "payment_method_drop_report": PAYMENT_METHOD_DROP_REPORT,
    "preparation_yield": PREPARATION_YIELD,
    "describe_columns": DESCRIBE_COLUMNS,
    "stream_sales_ingest": STREAM_SALES_INGEST,
    "stream_sales_by_store": STREAM_SALES_BY_STORE,
    "rerun_warehouse_load": RERUN_WAREHOUSE_LOAD,
    "recreate_sale_table": RECREATE_SALE_TABLE,
    "export_prepared_csv": EXPORT_PREPARED_CSV,
    "sales_by_store_and_payment_method": SALES_BY_STORE_AND_PAYMENT_METHOD,
    "customer_first_purchase_cohort": CUSTOMER_FIRST_PURCHASE_COHORT,
    "unparsed_sale_dates": UNPARSED_SALE_DATES,
    "late_arriving_sales": LATE_ARRIVING_SALES,
    "region_spelling_report": REGION_SPELLING_REPORT,
    "engagement_style_mapping_report": ENGAGEMENT_STYLE_MAPPING_REPORT,
    "supplier_tier_mapping_report": SUPPLIER_TIER_MAPPING_REPORT,
    "customer_preparation_audit": CUSTOMER_PREPARATION_AUDIT,
    "product_preparation_audit": PRODUCT_PREPARATION_AUDIT,
    "sales_cube": SALES_CUBE,
    "customer_history": CUSTOMER_HISTORY,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "product_abc_classes": PRODUCT_ABC_CLASSES,
    "date_dimension": DATE_DIMENSION,
    "refunds_by_store": REFUNDS_BY_STORE,
    "sale_price_check": SALE_PRICE_CHECK,
    "apply_sales_corrections": APPLY_SALES_CORRECTIONS,
    "forget_inactive_customers": FORGET_INACTIVE_CUSTOMERS,
    "stream_refund_alerts": STREAM_REFUND_ALERTS,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
}
