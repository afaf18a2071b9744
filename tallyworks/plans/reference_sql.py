"""Reference SQL (DuckDB dialect) stating what the queries return.

The SQL runs over the raw tables registered as views under their own names
(``order_records``, ``customer_records``, ``product_catalog``,
``view_requests``, ``export_lines``) and is an independent statement of the
cleaning and reporting rules, used by the tests to check the Spark plans.
Each ``*_SQL`` constant is a complete query named for what it computes;
they share the common table expressions built below.
"""

from __future__ import annotations

from tallyworks.functions.dates import MONTH_ABBREVIATIONS
from tallyworks.functions.text import NULL_TOKENS, STATUS_SYNONYMS

# --- expression helpers -------------------------------------------------------------

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_FULL_MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _tok(x: str) -> str:
    return f"(CASE WHEN {x} IN {_TOKENS} THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ymd(x: str, pattern: str, y: int, m: int, d: int) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({x}, '{pattern}', {i})"

    return (
        f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN try_cast({g(y)} || '-' || lpad({g(m)}, 2, '0') "
        f"|| '-' || lpad({g(d)}, 2, '0') AS DATE) END)"
    )


def _named(x: str, pattern: str, name_group: int, day_group: int, year_group: int, names) -> str:
    lst = "[" + ", ".join(f"'{n.lower()}'" for n in names) + "]"

    def g(i: int) -> str:
        return f"regexp_extract({x}, '{pattern}', {i})"

    month = f"list_position({lst}, lower({g(name_group)}))"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{pattern}') AND {month} > 0 THEN try_cast({g(year_group)} || '-' "
        f"|| lpad({month}::VARCHAR, 2, '0') || '-' || lpad({g(day_group)}, 2, '0') AS DATE) END)"
    )


def _order_date(x: str) -> str:
    return "coalesce(" + ", ".join(
        [
            _ymd(x, r"^(\d{4})-(\d{1,2})-(\d{1,2})$", 1, 2, 3),
            _ymd(x, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 2, 1),
            _ymd(x, r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 3, 1, 2),
        ]
    ) + ")"


def _signup(x: str) -> str:
    iso_dt = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}(:?\d{2})?)?$"
    dates = [
        _ymd(x, r"^(\d{4})-(\d{2})-(\d{2})$", 1, 2, 3),
    ]
    time_part = (
        f"(CASE WHEN regexp_full_match({x}, '{iso_dt}') THEN try_cast(regexp_extract({x}, '{iso_dt}', 1) || ' ' "
        f"|| regexp_extract({x}, '{iso_dt}', 2) AS TIMESTAMP) END)"
    )
    others = [
        _ymd(x, r"^(\d{4})/(\d{1,2})/(\d{1,2})$", 1, 2, 3),
        _ymd(x, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 1, 2),
        _ymd(x, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 3, 2, 1),
        _ymd(x, r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 3, 1, 2),
        _ymd(x, r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 3, 2, 1),
        _ymd(x, r"^(\d{4})(\d{2})(\d{2})$", 1, 2, 3),
        _named(x, r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$", 1, 2, 3, MONTH_ABBREVIATIONS),
        _named(x, r"^([A-Za-z]{4,9}) (\d{1,2}), (\d{4})$", 1, 2, 3, _FULL_MONTHS),
        _named(x, r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4})$", 2, 1, 3, MONTH_ABBREVIATIONS),
        _named(x, r"^(\d{1,2}) ([A-Za-z]{4,9}) (\d{4})$", 2, 1, 3, _FULL_MONTHS),
    ]
    parts = [f"CAST({dates[0]} AS TIMESTAMP)", time_part] + [f"CAST({o} AS TIMESTAMP)" for o in others]
    return "coalesce(" + ", ".join(parts) + ")"


def _amount(x: str) -> str:
    s = _strip(x)
    return (
        f"(CASE WHEN regexp_full_match({s}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$') "
        f"THEN try_cast({s} AS DECIMAL(18,4)) END)"
    )


def _status(x: str) -> str:
    s = f"lower({_strip(x)})"
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATUS_SYNONYMS.items())
    return f"(CASE {s} {cases} ELSE {s} END)"


def _money_text(x: str) -> str:
    return f"(({x})::VARCHAR::DECIMAL(38,2))::VARCHAR"


def _label(y: str, m: str) -> str:
    names = "[" + ", ".join(f"'{n}'" for n in MONTH_ABBREVIATIONS) + "]"
    n = f"try_cast({m} AS INTEGER)"
    return f"((CASE WHEN {n} BETWEEN 1 AND 12 THEN {names}[{n}] ELSE lpad({m}, 2, '0') END) || ' ' || {y})"


def _median_cte(name: str, source: str, value: str, keys: str) -> str:
    """Exact median per key: the middle value or the mean of the two."""
    part = f"PARTITION BY {keys}" if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""{name}_ranked AS (
    SELECT {sel}{value} AS v, row_number() OVER ({part} ORDER BY {value}) AS rn, count(*) OVER ({part}) AS n
    FROM {source} WHERE {value} IS NOT NULL
),
{name} AS (
    SELECT {sel}(min(v) FILTER (WHERE rn = (n + 1) // 2) + max(v) FILTER (WHERE rn = n // 2 + 1)) * 0.5 AS med,
           count(*) AS present_count
    FROM {name}_ranked {group}
)"""


# --- shared common table expressions ---------------------------------------------------

_CUSTOMERS = f"""
cust_prep AS (
    SELECT customer_id,
           {_strip(_tok('name'))} AS name,
           {_strip(_tok('email'))} AS email,
           {_strip(_tok('region'))} AS region,
           {_signup(_strip(_tok('signup_date')))} AS signup_date,
           loaded_at
    FROM customer_records
),
cust_dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY (signup_date IS NULL) DESC, signup_date DESC NULLS LAST, loaded_at DESC NULLS LAST,
                     name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST) AS rn
        FROM cust_prep)
    WHERE rn = 1
),
cust_clean AS (
    SELECT customer_id, name, lower(email) AS email,
           CASE WHEN region IS NULL OR region = '' THEN 'Unknown' ELSE region END AS region,
           signup_date,
           coalesce(contains(lower(email), '@') AND contains(lower(email), '.'), false) AS is_valid_email,
           loaded_at
    FROM cust_dedup
)"""

_ORDERS = f"""
ord_kept AS (
    SELECT order_id, customer_id, {_tok('product')} AS product, {_tok('amount')} AS amount,
           {_tok('order_date')} AS order_date, {_tok('status')} AS status, ingested_at,
           {_tok('source_file')} AS source_file
    FROM order_records
    WHERE order_id IS NOT NULL OR customer_id IS NOT NULL
),
ord_parsed AS (
    SELECT *, {_amount('amount')} AS amt, {_order_date('order_date')} AS order_day FROM ord_kept
),
{_median_cte('prod_med', '(SELECT * FROM ord_parsed WHERE product IS NOT NULL)', 'amt', 'product')},
ord_step AS (
    SELECT o.*, round(pm.med, 4)::DECIMAL(18,4) AS pmed, coalesce(o.amt, round(pm.med, 4)::DECIMAL(18,4)) AS step
    FROM ord_parsed o LEFT JOIN prod_med pm ON o.product = pm.product
),
{_median_cte('glob_med', 'ord_step', 'step', '')},
ord_filled AS (
    SELECT o.*, round(g.med, 4)::DECIMAL(18,4) AS gmed,
           coalesce(o.step, round(g.med, 4)::DECIMAL(18,4)) AS amount_filled
    FROM ord_step o, glob_med g
),
ord_clean AS (
    SELECT order_id, customer_id, product, amount_filled AS amount, order_day AS order_date,
           {_status('status')} AS status, strftime(order_day, '%Y-%m') AS order_year_month,
           ingested_at, source_file
    FROM ord_filled
)"""

_ENRICHED = """
oc AS (
    SELECT o.order_id, o.customer_id, nullif(o.product, '') AS product, o.amount, o.order_date,
           nullif(o.status, '') AS status, o.order_year_month,
           nullif(c.name, '') AS name, nullif(c.email, '') AS email, nullif(c.region, '') AS region,
           c.signup_date, c.is_valid_email
    FROM ord_clean o LEFT JOIN cust_clean c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
),
enr AS (
    SELECT oc.* EXCLUDE (signup_date), p.product_id, p.category, p.unit_price
    FROM oc LEFT JOIN product_catalog p ON oc.product IS NOT DISTINCT FROM p.product_name
),
done AS (SELECT * FROM enr WHERE status = 'completed'),
monthly AS (
    SELECT order_year_month, coalesce(sum(amount), 0)::DOUBLE AS total_revenue
    FROM done WHERE order_year_month IS NOT NULL GROUP BY order_year_month
),
periods AS (
    SELECT order_year_month, split_part(order_year_month, '-', 1) AS y,
           substr(order_year_month, strpos(order_year_month, '-') + 1) AS m, total_revenue
    FROM monthly
),
spend AS (
    SELECT customer_id, name, region, coalesce(sum(amount), 0)::DOUBLE AS total_spend
    FROM done WHERE customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL
    GROUP BY customer_id, name, region
),
cutoff AS (SELECT max(order_date) AS latest_order_date, max(order_date) - INTERVAL 90 DAY AS cutoff_date FROM done),
recent AS (
    SELECT d.order_id, d.customer_id, d.order_date, d.amount
    FROM done d, cutoff c WHERE d.order_date >= c.cutoff_date
),
active AS (SELECT DISTINCT customer_id FROM recent WHERE customer_id IS NOT NULL),
top AS (
    SELECT row_number() OVER (ORDER BY s.total_spend DESC, s.customer_id ASC)::INTEGER AS position,
           s.customer_id, s.name, s.region, s.total_spend, a.customer_id IS NULL AS churned
    FROM (SELECT * FROM spend ORDER BY total_spend DESC, customer_id ASC LIMIT 10) s
    LEFT JOIN active a ON s.customer_id = a.customer_id
),
categories AS (
    SELECT category, coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
           sum(amount)::DOUBLE / count(amount) AS average_order_value,
           count(order_id) AS number_of_orders
    FROM done WHERE category IS NOT NULL GROUP BY category
),
by_region AS (
    SELECT region, count(DISTINCT customer_id) AS number_of_customers
    FROM cust_clean WHERE nullif(region, '') IS NOT NULL GROUP BY region
),
orders_region AS (
    SELECT region, count(order_id) AS number_of_orders, coalesce(sum(amount), 0)::DOUBLE AS total_revenue
    FROM done WHERE region IS NOT NULL GROUP BY region
),
regional AS (
    SELECT c.region, c.number_of_customers, coalesce(o.number_of_orders, 0) AS number_of_orders,
           coalesce(o.total_revenue, 0.0) AS total_revenue,
           CASE WHEN c.number_of_customers = 0 THEN NULL
                ELSE coalesce(o.total_revenue, 0.0) / c.number_of_customers END AS avg_revenue_per_customer
    FROM by_region c LEFT JOIN orders_region o ON c.region = o.region
)"""

_ALL = "WITH " + ",".join([_CUSTOMERS, _ORDERS, _ENRICHED]) + "\n"
_CUST_ONLY = "WITH " + _CUSTOMERS + "\n"
_ORD_ONLY = "WITH " + _ORDERS + "\n"


def _distinct(table: str, column: str, out: str, expr: str) -> str:
    return f"SELECT {column}, {expr} AS {out} FROM (SELECT DISTINCT {column} FROM {table})"


# --- cleaning steps -------------------------------------------------------------------------

NULL_TOKEN_NORMALIZE_SQL = (
    f"SELECT order_id, customer_id, {_tok('product')} AS product, {_tok('amount')} AS amount, "
    f"{_tok('order_date')} AS order_date, {_tok('status')} AS status, ingested_at, "
    f"{_tok('source_file')} AS source_file FROM order_records"
)
DROP_KEYLESS_ORDERS_SQL = "SELECT * FROM order_records WHERE order_id IS NOT NULL OR customer_id IS NOT NULL"
STRIP_TEXT_SQL = _distinct("customer_records", "name", "name_stripped", _strip("name"))
EMAIL_VALIDITY_FLAG_SQL = _distinct(
    "customer_records", "email", "is_valid_email",
    f"coalesce(contains({_tok('email')}, '@') AND contains({_tok('email')}, '.'), false)",
)
DEFAULT_REGION_SQL = _distinct(
    "customer_records", "region", "region_clean",
    f"coalesce(nullif({_strip(_tok('region'))}, ''), 'Unknown')",
)
NORMALIZE_STATUS_SQL = _distinct("order_records", "status", "status_clean", _status(_tok("status")))
PARSE_SIGNUP_DATE_SQL = _distinct("customer_records", "signup_date", "signup_ts", _signup(_strip(_tok("signup_date"))))
PARSE_ORDER_DATE_SQL = _distinct("order_records", "order_date", "order_day", _order_date(_tok("order_date")))
COERCE_AMOUNT_SQL = _distinct("order_records", "amount", "amount_value", _amount(_tok("amount")))
ORDER_YEAR_MONTH_SQL = _distinct(
    "order_records", "order_date", "order_year_month", f"strftime({_order_date(_tok('order_date'))}, '%Y-%m')"
)
DEDUP_LATEST_CUSTOMER_SQL = f"""
SELECT customer_id, name, email, region, signup_date, loaded_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY (p IS NULL) DESC, p DESC NULLS LAST, loaded_at DESC NULLS LAST, name DESC NULLS LAST,
                 email DESC NULLS LAST, region DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn
    FROM (SELECT *, {_signup(_strip(_tok('signup_date')))} AS p FROM customer_records))
WHERE rn = 1"""
PRODUCT_AMOUNT_MEDIANS_SQL = _ORD_ONLY + """
SELECT k.product, pm.med::DOUBLE AS median_amount, count(k.amt) AS present_count
FROM ord_parsed k LEFT JOIN prod_med pm ON k.product = pm.product
WHERE k.product IS NOT NULL GROUP BY k.product, pm.med"""
GLOBAL_AMOUNT_MEDIAN_SQL = _ORD_ONLY + "SELECT med::DOUBLE AS global_median FROM glob_med"
IMPUTE_AMOUNT_SQL = _ORD_ONLY.replace(
    f"{_tok('product')} AS product, {_tok('amount')} AS amount,",
    f"{_tok('product')} AS product, product AS product_raw, amount AS amount_raw, {_tok('amount')} AS amount,",
) + """
SELECT order_id, customer_id, product_raw AS product, amount_raw, amount_filled AS amount,
       CASE WHEN amt IS NOT NULL THEN 'present' WHEN pmed IS NOT NULL THEN 'product'
            WHEN gmed IS NOT NULL THEN 'global' ELSE 'none' END AS fill
FROM ord_filled"""
AMOUNT_FILL_SUMMARY_SQL = (
    "SELECT fill, count(*)::BIGINT AS row_count, sum(amount)::DOUBLE AS total_amount FROM ("
    + IMPUTE_AMOUNT_SQL
    + ") GROUP BY fill"
)
CLEAN_CUSTOMERS_SQL = _CUST_ONLY + "SELECT * FROM cust_clean"
CLEAN_ORDERS_SQL = _ORD_ONLY + "SELECT * FROM ord_clean"
SORT_CUSTOMERS_BY_SIGNUP_SQL = _CUST_ONLY + """
SELECT row_number() OVER (ORDER BY signup_date ASC NULLS LAST, customer_id ASC NULLS LAST) AS position,
       customer_id, name, signup_date
FROM cust_clean"""

# --- data quality ---------------------------------------------------------------------------

_CUSTOMER_RAW_COLUMNS = ("customer_id", "name", "email", "region", "signup_date", "loaded_at")
_ORDER_RAW_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date", "status", "ingested_at", "source_file")
_TEXT = {"name", "email", "region", "signup_date", "product", "amount", "order_date", "status", "source_file"}


def _null_rows(table: str, name: str, columns, metric: str | None) -> str:
    parts = []
    for c in columns:
        expr = _tok(c) if c in _TEXT else c
        if metric:
            parts.append(f"SELECT '{name}' AS table_name, '{metric}' AS metric, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {expr} IS NULL) AS value FROM {table}")
        else:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {expr} IS NULL) AS null_count FROM {table}")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = (
    _null_rows("customer_records", "customer_records", _CUSTOMER_RAW_COLUMNS, None)
    + "\nUNION ALL "
    + _null_rows("order_records", "order_records", _ORDER_RAW_COLUMNS, None)
)
ROW_COUNT_AUDIT_SQL = _CUST_ONLY.rstrip() + "," + _ORDERS + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM customer_records) AS rows_before,
       (SELECT count(*) FROM cust_clean) AS rows_after,
       (SELECT count(*) FROM customer_records) - (SELECT count(*) FROM cust_clean) AS duplicates_removed
UNION ALL
SELECT 'orders', (SELECT count(*) FROM order_records), (SELECT count(*) FROM ord_clean), 0"""


def _after_rows(name: str, table: str, columns) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}', 'nulls_after', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {table}" for c in columns
    )


CLEANING_REPORT_SQL = _CUST_ONLY.rstrip() + "," + _ORDERS + f"""
SELECT 'customers' AS table_name, 'rows_before' AS metric, NULL::VARCHAR AS column_name,
       count(*) AS value FROM customer_records
UNION ALL SELECT 'customers', 'rows_after', NULL, count(*) FROM cust_clean
UNION ALL SELECT 'customers', 'duplicates_removed', NULL,
       (SELECT count(*) FROM customer_records) - (SELECT count(*) FROM cust_clean)
UNION ALL SELECT 'orders', 'rows_before', NULL, count(*) FROM order_records
UNION ALL SELECT 'orders', 'rows_after', NULL, count(*) FROM ord_clean
UNION ALL SELECT 'orders', 'duplicates_removed', NULL, 0
UNION ALL {_null_rows('customer_records', 'customers', _CUSTOMER_RAW_COLUMNS, 'nulls_before')}
UNION ALL {_null_rows('order_records', 'orders', _ORDER_RAW_COLUMNS, 'nulls_before')}
UNION ALL {_after_rows('customers', 'cust_clean',
                       ('customer_id', 'name', 'email', 'region', 'signup_date', 'is_valid_email', 'loaded_at'))}
UNION ALL {_after_rows('orders', 'ord_clean',
                       ('order_id', 'customer_id', 'product', 'amount', 'order_date', 'status', 'order_year_month',
                        'ingested_at', 'source_file'))}"""
UNPARSEABLE_DATE_COUNT_SQL = (
    f"SELECT count(*) FILTER (WHERE {_tok('signup_date')} IS NOT NULL AND "
    f"{_signup(_strip(_tok('signup_date')))} IS NULL) AS unparseable FROM customer_records"
)
UNMATCHED_CUSTOMER_COUNT_SQL = _ALL + "SELECT count(*) FILTER (WHERE name IS NULL) AS orders_without_customer FROM oc"
UNMATCHED_PRODUCT_COUNT_SQL = _ALL + "SELECT count(*) FILTER (WHERE product_id IS NULL) AS orders_without_product FROM enr"
INPUT_VALIDATION_SQL = """
WITH headers AS (
    SELECT DISTINCT file_name, string_split(line, ',') AS names FROM export_lines WHERE line_no = 1
),
expected AS (
    SELECT * FROM (VALUES
        ('customers', 'customer_id', true), ('customers', 'name', false), ('customers', 'email', false),
        ('customers', 'region', false), ('customers', 'signup_date', false),
        ('orders', 'order_id', true), ('orders', 'customer_id', true), ('orders', 'product', false),
        ('orders', 'amount', false), ('orders', 'order_date', false), ('orders', 'status', false)
    ) AS t(kind, column_name, required)
)
SELECT h.file_name, e.column_name, e.required
FROM headers h JOIN expected e
  ON (h.file_name LIKE 'customers\\_%' ESCAPE '\\' AND e.kind = 'customers')
  OR (h.file_name LIKE 'orders\\_%' ESCAPE '\\' AND e.kind = 'orders')
WHERE NOT list_contains(h.names, e.column_name)"""

# --- enrichment and reports -----------------------------------------------------------------

JOIN_ORDERS_CUSTOMERS_SQL = _ALL + "SELECT * FROM oc"
ENRICHED_ORDERS_SQL = _ALL + "SELECT * FROM enr"
ENRICHED_ORDERS_STRICT_KEYS_SQL = (
    _ALL.replace("o.customer_id IS NOT DISTINCT FROM c.customer_id", "o.customer_id = c.customer_id")
    .replace("oc.product IS NOT DISTINCT FROM p.product_name", "oc.product = p.product_name")
    + "SELECT * FROM enr"
)
COMPLETED_ORDERS_SQL = _ALL + (
    "SELECT order_id, customer_id, product, amount, order_date, status, order_year_month, name, region, "
    "product_id, category FROM done"
)
MONTHLY_REVENUE_SQL = _ALL + "SELECT * FROM monthly"
CUSTOMER_SPEND_SQL = _ALL + "SELECT * FROM spend"
LATEST_ORDER_DATE_SQL = _ALL + "SELECT latest_order_date FROM cutoff"
CHURN_CUTOFF_SQL = _ALL + "SELECT latest_order_date, cutoff_date::DATE AS cutoff_date FROM cutoff"
RECENT_COMPLETED_ORDERS_SQL = _ALL + "SELECT * FROM recent"
ACTIVE_CUSTOMERS_SQL = _ALL + "SELECT * FROM active"
CHURN_FLAGS_SQL = _ALL + """
SELECT s.customer_id, s.name, s.region, s.total_spend, a.customer_id IS NULL AS churned
FROM spend s LEFT JOIN active a ON s.customer_id = a.customer_id"""
TOP_CUSTOMERS_SQL = _ALL + "SELECT * FROM top"
CATEGORY_PERFORMANCE_SQL = _ALL + "SELECT * FROM categories"
CUSTOMERS_BY_REGION_SQL = _CUST_ONLY + """
SELECT region, count(DISTINCT customer_id) AS number_of_customers
FROM cust_clean WHERE nullif(region, '') IS NOT NULL GROUP BY region"""
ORDERS_BY_REGION_SQL = _ALL + "SELECT * FROM orders_region"
REGIONAL_ANALYSIS_SQL = _ALL + "SELECT * FROM regional"
REVENUE_PER_CUSTOMER_SQL = _ALL + "SELECT region, avg_revenue_per_customer FROM regional"

# --- dashboard views ------------------------------------------------------------------------

CATEGORY_REVENUE_SERIES_SQL = _ALL + "SELECT category AS label, total_revenue AS value FROM categories"
REVENUE_YEARS_SQL = _ALL + """
SELECT row_number() OVER (ORDER BY y)::INTEGER AS position, y AS year FROM (SELECT DISTINCT y FROM periods)"""
REVENUE_MONTHS_FOR_2023_SQL = _ALL + """
SELECT row_number() OVER (ORDER BY m)::INTEGER AS position, m AS month
FROM (SELECT DISTINCT m FROM periods WHERE y = '2023')"""
REVENUE_RANGE_FILTER_2023_APR_SEP_SQL = _ALL + """
SELECT order_year_month, total_revenue FROM periods WHERE y = '2023' AND m >= '04' AND m <= '09'"""
SPLIT_YEAR_MONTH_SQL = _ALL + "SELECT order_year_month, y AS year, m AS month FROM periods"
MONTH_LABEL_SQL = _ALL + f"SELECT order_year_month, {_label('y', 'm')} AS label FROM periods"

_RESOLVED = """
overall AS (SELECT min(y) AS earliest, count(*) AS n FROM periods),
per_year AS (SELECT y, min(m) AS smin, max(m) AS smax, list(m) AS ms FROM periods GROUP BY y),
req AS (
    SELECT r.*, coalesce(r.year, o.earliest) AS ry FROM requests r, overall o WHERE o.n > 0
),
resolved AS (
    SELECT req.*,
           CASE WHEN p.y IS NULL THEN req.from_month
                WHEN coalesce(list_contains(p.ms, req.from_month), false) THEN req.from_month ELSE p.smin END AS rf,
           CASE WHEN p.y IS NULL THEN req.to_month
                WHEN coalesce(list_contains(p.ms, req.to_month), false) THEN req.to_month ELSE p.smax END AS rt
    FROM req LEFT JOIN per_year p ON req.ry = p.y
)"""


def _lit(v) -> str:
    return "NULL::VARCHAR" if v is None else f"'{v}'"


def _one_period(year, from_month, to_month) -> str:
    lit = _lit
    return (
        f"requests AS (SELECT 0 AS request_id, {lit(year)} AS year, {lit(from_month)} AS from_month, "
        f"{lit(to_month)} AS to_month),"
    )


REVENUE_RANGE_BOUNDS_FROM_JAN_TO_MAY_SQL = _ALL.rstrip() + ",\n" + _one_period(None, "01", "05") + _RESOLVED + """
SELECT ry AS year, rf AS from_month_resolved, rt AS to_month_resolved FROM resolved"""
REVENUE_TREND_DEFAULT_PERIOD_SQL = _ALL.rstrip() + ",\n" + _one_period(None, None, None) + _RESOLVED + f"""
SELECT row_number() OVER (ORDER BY p.order_year_month)::INTEGER AS position, p.y AS year, p.m AS month,
       {_label('p.y', 'p.m')} AS label, p.total_revenue AS value
FROM resolved r JOIN periods p ON p.y = r.ry AND p.m >= r.rf AND p.m <= r.rt"""
DASHBOARD_TREND_BATCH_SQL = _ALL.rstrip() + ",\nrequests AS (SELECT * FROM view_requests)," + _RESOLVED + f"""
SELECT r.request_id,
       row_number() OVER (PARTITION BY r.request_id ORDER BY p.order_year_month)::INTEGER AS position,
       p.order_year_month, {_label('p.y', 'p.m')} AS label, p.total_revenue AS value
FROM resolved r JOIN periods p ON p.y = r.ry AND p.m >= r.rf AND p.m <= r.rt"""


def _customer_rows(requests: str, keep_request: bool) -> str:
    order = []
    for key in ("name", "region", "total_spend", "churned"):
        order.append(f"CASE WHEN k = '{key}' AND up THEN t.{key} END ASC NULLS FIRST")
        order.append(f"CASE WHEN k = '{key}' AND NOT up THEN t.{key} END DESC NULLS LAST")
    order += ["t.total_spend DESC", "t.customer_id ASC"]
    part = "PARTITION BY q.request_id " if keep_request else ""
    return f""",
req AS ({requests}),
q AS (
    SELECT *, coalesce(sort_asc, k IN ('name', 'region')) AS up FROM (
        SELECT request_id, search, sort_asc,
               CASE WHEN sort_key IN ('name', 'region', 'total_spend', 'churned') THEN sort_key
                    ELSE 'total_spend' END AS k
        FROM req)
)
SELECT q.request_id,
       row_number() OVER ({part}ORDER BY {', '.join(order)})::INTEGER AS position,
       t.customer_id, t.name, t.region, t.total_spend, t.churned,
       {_money_text('t.total_spend')} AS total_spend_text,
       CASE WHEN t.churned THEN 'Churned' ELSE 'Active' END AS churn_label
FROM q JOIN top t
  ON q.search IS NULL OR q.search = '' OR contains(lower(t.name), lower(q.search))
  OR contains(lower(t.region), lower(q.search))"""


def _one_view(search, key, asc) -> str:
    lit = _lit
    b = "NULL::BOOLEAN" if asc is None else ("true" if asc else "false")
    return f"SELECT 0 AS request_id, {lit(search)} AS search, {lit(key)} AS sort_key, {b} AS sort_asc"


CUSTOMER_SEARCH_AN_SQL = _ALL + """
SELECT customer_id, name, region, total_spend, churned FROM top
WHERE contains(lower(name), 'an') OR contains(lower(region), 'an')"""
CUSTOMER_SORT_BY_CHURN_SQL = (
    "SELECT position, customer_id, name, region, total_spend, churned FROM ("
    + _ALL.rstrip() + _customer_rows(_one_view(None, "churned", None), False) + ")"
)
TOP_CUSTOMERS_VIEW_NOR_SQL = (
    "SELECT position, customer_id, name, region, total_spend_text, churn_label FROM ("
    + _ALL.rstrip() + _customer_rows(_one_view("nor", None, None), False) + ")"
)
DASHBOARD_TOP_CUSTOMERS_BATCH_SQL = (
    "SELECT request_id, position, customer_id, total_spend_text, churn_label FROM ("
    + _ALL.rstrip()
    + _customer_rows("SELECT request_id, search, sort_key, sort_asc FROM view_requests", True)
    + ")"
)
CHURN_LABEL_SQL = _ALL + (
    "SELECT customer_id, CASE WHEN churned THEN 'Churned' ELSE 'Active' END AS churn_label FROM top"
)
FORMAT_MONEY_SQL = _ALL + f"""
SELECT region, {_money_text('total_revenue')} AS total_revenue_text,
       {_money_text('coalesce(avg_revenue_per_customer, 0.0)')} AS avg_revenue_text
FROM regional"""
REGION_SUMMARY_VIEW_SQL = _ALL + f"""
SELECT region, number_of_customers, number_of_orders, {_money_text('total_revenue')} AS total_revenue_text,
       {_money_text('coalesce(avg_revenue_per_customer, 0.0)')} AS avg_revenue_text
FROM regional"""

# --- jobs and incremental forms (their final state equals a batch query) -----------------

CLEAN_JOB_MANIFEST_SQL = _CUST_ONLY.rstrip() + "," + _ORDERS + """
SELECT 'customers_clean' AS output_name, count(*) AS row_count FROM cust_clean
UNION ALL SELECT 'orders_clean', count(*) FROM ord_clean
UNION ALL SELECT 'cleaning_report', 36"""
ANALYZE_JOB_MANIFEST_SQL = _ALL + """
SELECT 'monthly_revenue' AS output_name, count(*) AS value FROM monthly
UNION ALL SELECT 'top_customers', count(*) FROM top
UNION ALL SELECT 'category_performance', count(*) FROM categories
UNION ALL SELECT 'regional_analysis', count(*) FROM regional
UNION ALL SELECT 'orders_without_customer', count(*) FILTER (WHERE name IS NULL) FROM oc
UNION ALL SELECT 'orders_without_product', count(*) FILTER (WHERE product_id IS NULL) FROM enr"""
CSV_EXPORT_MANIFEST_SQL = _ALL + """
SELECT 'customers_clean' AS output_name, count(*) AS row_count FROM cust_clean
UNION ALL SELECT 'orders_clean', count(*) FROM ord_clean
UNION ALL SELECT 'monthly_revenue', count(*) FROM monthly
UNION ALL SELECT 'top_customers', count(*) FROM top
UNION ALL SELECT 'category_performance', count(*) FROM categories
UNION ALL SELECT 'regional_analysis', count(*) FROM regional"""
JSON_EXPORT_MANIFEST_SQL = _ALL + """
SELECT 'monthly_revenue' AS output_name, count(*) AS row_count FROM monthly
UNION ALL SELECT 'top_customers', count(*) FROM top
UNION ALL SELECT 'category_performance', count(*) FROM categories
UNION ALL SELECT 'regional_analysis', count(*) FROM regional"""
REVENUE_CUBE_SQL = _ALL + """
SELECT concat_ws(',', CASE WHEN grouping(order_year_month) = 0 THEN 'order_year_month' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END) AS grouped_by,
       order_year_month, region, category, coalesce(sum(amount)::DOUBLE, 0) AS total_revenue, count(*) AS order_rows
FROM done GROUP BY CUBE (order_year_month, region, category)"""
ROLLING_ACTIVE_CUSTOMERS_SQL = _ORD_ONLY + """,
bought AS (
    SELECT DISTINCT customer_id, order_date::DATE AS day FROM ord_clean
    WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM bought)
SELECT d.day, count(DISTINCT b.customer_id) AS active_customers
FROM days d LEFT JOIN bought b ON b.day <= d.day AND b.day > d.day - 90 GROUP BY d.day"""
USER_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true)::INT AS starts
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(value::DECIMAL(18,4)) FILTER (event_type = 'purchase'), 0)::DOUBLE AS purchase_value
FROM numbered GROUP BY user_id, session"""
PURCHASE_FUNNEL_SQL = """
WITH signup AS (SELECT user_id, min(ts) AS at FROM events WHERE event_type = 'signup' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id),
viewed AS (SELECT user_id, min(ts) AS at FROM events e JOIN signup s USING (user_id) WHERE event_type = 'view' AND ts > s.at GROUP BY user_id),
clicked AS (SELECT user_id, min(ts) AS at FROM events e JOIN viewed v USING (user_id) WHERE event_type = 'click' AND ts > v.at GROUP BY user_id),
bought AS (SELECT user_id, min(ts) AS at FROM events e JOIN clicked c USING (user_id) WHERE event_type = 'purchase' AND ts > c.at GROUP BY user_id)
SELECT user_id, 1 + (v.at IS NOT NULL)::INT + (c.at IS NOT NULL)::INT + (b.at IS NOT NULL)::INT AS steps_reached,
       s.at AS signup_at, v.at AS view_at, c.at AS click_at, b.at AS purchase_at
FROM signup s LEFT JOIN viewed v USING (user_id) LEFT JOIN clicked c USING (user_id) LEFT JOIN bought b USING (user_id)"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query SQL can state exactly."""
    return {
        "null_token_normalize": NULL_TOKEN_NORMALIZE_SQL,
        "drop_keyless_orders": DROP_KEYLESS_ORDERS_SQL,
        "strip_text": STRIP_TEXT_SQL,
        "email_validity_flag": EMAIL_VALIDITY_FLAG_SQL,
        "default_region": DEFAULT_REGION_SQL,
        "normalize_status": NORMALIZE_STATUS_SQL,
        "parse_signup_date": PARSE_SIGNUP_DATE_SQL,
        "parse_order_date": PARSE_ORDER_DATE_SQL,
        "coerce_amount": COERCE_AMOUNT_SQL,
        "order_year_month": ORDER_YEAR_MONTH_SQL,
        "dedup_latest_customer": DEDUP_LATEST_CUSTOMER_SQL,
        "product_amount_medians": PRODUCT_AMOUNT_MEDIANS_SQL,
        "global_amount_median": GLOBAL_AMOUNT_MEDIAN_SQL,
        "impute_amount": IMPUTE_AMOUNT_SQL,
        "clean_customers": CLEAN_CUSTOMERS_SQL,
        "clean_orders": CLEAN_ORDERS_SQL,
        "sort_customers_by_signup": SORT_CUSTOMERS_BY_SIGNUP_SQL,
        "input_validation": INPUT_VALIDATION_SQL,
        "join_orders_customers": JOIN_ORDERS_CUSTOMERS_SQL,
        "enriched_orders": ENRICHED_ORDERS_SQL,
        "enriched_orders_strict_keys": ENRICHED_ORDERS_STRICT_KEYS_SQL,
        "completed_orders": COMPLETED_ORDERS_SQL,
        "monthly_revenue": MONTHLY_REVENUE_SQL,
        "customer_spend": CUSTOMER_SPEND_SQL,
        "latest_order_date": LATEST_ORDER_DATE_SQL,
        "churn_cutoff": CHURN_CUTOFF_SQL,
        "recent_completed_orders": RECENT_COMPLETED_ORDERS_SQL,
        "active_customers": ACTIVE_CUSTOMERS_SQL,
        "churn_flags": CHURN_FLAGS_SQL,
        "top_customers": TOP_CUSTOMERS_SQL,
        "category_performance": CATEGORY_PERFORMANCE_SQL,
        "customers_by_region": CUSTOMERS_BY_REGION_SQL,
        "orders_by_region": ORDERS_BY_REGION_SQL,
        "regional_analysis": REGIONAL_ANALYSIS_SQL,
        "revenue_per_customer": REVENUE_PER_CUSTOMER_SQL,
        "category_revenue_series": CATEGORY_REVENUE_SERIES_SQL,
        "revenue_years": REVENUE_YEARS_SQL,
        "revenue_months_for_year": REVENUE_MONTHS_FOR_2023_SQL,
        "revenue_range_bounds": REVENUE_RANGE_BOUNDS_FROM_JAN_TO_MAY_SQL,
        "revenue_range_filter": REVENUE_RANGE_FILTER_2023_APR_SEP_SQL,
        "split_year_month": SPLIT_YEAR_MONTH_SQL,
        "month_label": MONTH_LABEL_SQL,
        "revenue_trend": REVENUE_TREND_DEFAULT_PERIOD_SQL,
        "customer_search": CUSTOMER_SEARCH_AN_SQL,
        "customer_dynamic_sort": CUSTOMER_SORT_BY_CHURN_SQL,
        "churn_label": CHURN_LABEL_SQL,
        "top_customers_view": TOP_CUSTOMERS_VIEW_NOR_SQL,
        "format_money": FORMAT_MONEY_SQL,
        "region_summary_view": REGION_SUMMARY_VIEW_SQL,
        "dashboard_trend_batch": DASHBOARD_TREND_BATCH_SQL,
        "dashboard_top_customers_batch": DASHBOARD_TOP_CUSTOMERS_BATCH_SQL,
        "clean_job": CLEAN_JOB_MANIFEST_SQL,
        "analyze_job": ANALYZE_JOB_MANIFEST_SQL,
        "mart_csv_export": CSV_EXPORT_MANIFEST_SQL,
        "mart_json_export": JSON_EXPORT_MANIFEST_SQL,
        "revenue_cube": REVENUE_CUBE_SQL,
        "rolling_active_customers": ROLLING_ACTIVE_CUSTOMERS_SQL,
        "user_sessions": USER_SESSIONS_SQL,
        "purchase_funnel": PURCHASE_FUNNEL_SQL,
    }
