"""Expected-result SQL (DuckDB dialect) for the retail jobs, used by the tests as an
independent statement of what each job returns.

The SQL runs over the landed tables registered as views under their own names
(``feed_files``, ``order_rows``, ``customer_rows``, ``payment_rows``).  It shares
nothing with the Spark code but the rules themselves.
"""

from __future__ import annotations

# Header-name normalisation: lower-case, runs outside 0-9a-z -> '_', strip outer '_',
# 'col' when nothing is left.
_NORM = "trim(regexp_replace(lower(h), '[^0-9a-z]+', '_', 'g'), '_')"
NORMALIZED_HEADER = f"list_transform(header, lambda h: CASE WHEN {_NORM} = '' THEN 'col' ELSE {_NORM} END)"


def _field(name: str) -> str:
    return f"nullif(fields[coalesce(list_position(names, '{name}'), 0)], '')"


def _clean(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '[\\x00-\\x1f\\x7f]', '', 'g'), ' ')"


def _int(v: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract({v}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def _double(v: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({v} AS DOUBLE) END"
    )


def _date(v: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}([ T][0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?)?') "
        f"THEN TRY_CAST(regexp_extract({v}, '^[0-9]{{4}}', 0) || '-' || "
        f"lpad(regexp_extract({v}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), 2, '0') || '-' || "
        f"lpad(regexp_extract({v}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), 2, '0') AS DATE) END"
    )


_TS = "([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|([+-])(0[0-9]|1[0-8]):([0-5][0-9]))?)?"


def _timestamp(v: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({v}, '^{_TS}$', {i})"

    secs = (
        f"coalesce(TRY_CAST(nullif({g(3)}, '') AS INTEGER), 0) * 3600 + "
        f"coalesce(TRY_CAST(nullif({g(4)}, '') AS INTEGER), 0) * 60 + "
        f"coalesce(TRY_CAST(nullif({g(5)}, '') AS INTEGER), 0) - "
        f"CASE WHEN {g(7)} = '' THEN 0 ELSE (CASE WHEN {g(7)} = '-' THEN -1 ELSE 1 END) * "
        f"(CAST({g(8)} AS INTEGER) * 3600 + CAST({g(9)} AS INTEGER) * 60) END"
    )
    valid = (
        f"regexp_full_match({v}, '{_TS}') AND TRY_CAST({g(1)} AS DATE) IS NOT NULL "
        f"AND coalesce(TRY_CAST(nullif({g(3)}, '') AS INTEGER), 0) < 24 "
        f"AND coalesce(TRY_CAST(nullif({g(4)}, '') AS INTEGER), 0) < 60 "
        f"AND coalesce(TRY_CAST(nullif({g(5)}, '') AS INTEGER), 0) < 60"
    )
    return f"CASE WHEN {valid} THEN CAST(TRY_CAST({g(1)} AS DATE) AS TIMESTAMP) + to_seconds({secs}) END"


_CAST = {"int": _int, "double": _double, "date": _date, "timestamp": _timestamp, "string": lambda v: v}

ORDERS_COLUMNS = [
    ("order_id", "int"), ("customer_id", "int"), ("order_date", "date"), ("product", "string"),
    ("quantity", "int"), ("unit_price", "double"), ("status", "string"), ("currency", "string"),
]
CUSTOMERS_COLUMNS = [
    ("customer_id", "int"), ("name", "string"), ("email", "string"), ("country", "string"), ("signup_date", "date"),
]
PAYMENTS_COLUMNS = [
    ("payment_id", "int"), ("order_id", "int"), ("amount", "double"), ("method", "string"), ("paid_at", "timestamp"),
]


def typed_records_cte(feed: str, table: str, columns: list[tuple[str, str]]) -> str:
    """CTEs ending in ``{feed}_typed``: one row per distinct (file_id, row_no), bound to
    its own file's header, cleansed and cast; carries file_id, row_no, landed_at."""
    cleaned = ",\n    ".join(f"{_clean(_field(n))} AS {n}" for n, _ in columns)
    typed = ",\n    ".join(f"{_CAST[t](n)} AS {n}" for n, t in columns)
    return f"""{feed}_files AS (
  SELECT file_id, landed_at, path, {NORMALIZED_HEADER} AS names FROM feed_files WHERE feed = '{feed}'
), {feed}_records AS (
  SELECT DISTINCT ON (file_id, row_no) * FROM {table}
), {feed}_clean AS (
  SELECT r.file_id, r.row_no, f.landed_at,
    {cleaned}
  FROM {feed}_records r JOIN {feed}_files f USING (file_id)
), {feed}_typed AS (
  SELECT file_id, row_no, landed_at,
    {typed}
  FROM {feed}_clean
)"""


def silver_cte(feed: str, table: str, columns: list[tuple[str, str]], drop_null_key: bool) -> str:
    key = columns[0][0]
    order = ", ".join(f"{n} NULLS LAST" for n, _ in columns[1:])
    where = f"WHERE {key} IS NOT NULL" if drop_null_key else ""
    names = ", ".join(n for n, _ in columns)
    return f"""{typed_records_cte(feed, table, columns)}, {feed}_silver AS (
  SELECT {names} FROM {feed}_typed {where}
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1
)"""


ORDERS_SILVER_CTE = silver_cte("orders", "order_rows", ORDERS_COLUMNS, True)
CUSTOMERS_SILVER_CTE = silver_cte("customers", "customer_rows", CUSTOMERS_COLUMNS, False)
PAYMENTS_SILVER_CTE = silver_cte("payments", "payment_rows", PAYMENTS_COLUMNS, False)

ORDERS_SILVER_SQL = f"WITH {ORDERS_SILVER_CTE}\nSELECT * FROM orders_silver"
CUSTOMERS_SILVER_SQL = f"WITH {CUSTOMERS_SILVER_CTE}\nSELECT * FROM customers_silver"
PAYMENTS_SILVER_SQL = f"WITH {PAYMENTS_SILVER_CTE}\nSELECT * FROM payments_silver"

# round(x, 2) in DuckDB rounds the binary double; rounding through DECIMAL rounds the
# shortest decimal text half away from zero, as Spark's round does.
def _round2(expr: str) -> str:
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE)"


REVENUE_BY_CUSTOMER_SQL = f"""WITH {ORDERS_SILVER_CTE}
SELECT customer_id, {_round2('sum(quantity * unit_price)')} AS total_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM orders_silver GROUP BY customer_id ORDER BY customer_id NULLS FIRST"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""WITH {ORDERS_SILVER_CTE}, gold AS (
  SELECT customer_id, {_round2('sum(quantity * unit_price)')} AS total_revenue,
         CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
  FROM orders_silver GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS INTEGER) AS rank_no,
       customer_id, total_revenue, order_count
FROM gold WHERE customer_id IS NOT NULL AND total_revenue IS NOT NULL
ORDER BY total_revenue DESC, customer_id LIMIT 10"""

REVENUE_BY_COUNTRY_SQL = f"""WITH {ORDERS_SILVER_CTE}, {CUSTOMERS_SILVER_CTE}
SELECT c.country, {_round2('sum(o.quantity * o.unit_price)')} AS total_revenue,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customers
FROM orders_silver o LEFT JOIN customers_silver c ON o.customer_id = c.customer_id
GROUP BY c.country"""

REVENUE_BY_MONTH_SQL = f"""WITH {ORDERS_SILVER_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, currency,
       {_round2('sum(quantity * unit_price)')} AS total_revenue, CAST(count(*) AS BIGINT) AS orders
FROM orders_silver GROUP BY ALL"""

REVENUE_BY_PRODUCT_SQL = f"""WITH {ORDERS_SILVER_CTE}
SELECT product, {_round2('sum(quantity * unit_price)')} AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS orders
FROM orders_silver GROUP BY product"""

ORDER_STATUS_SUMMARY_SQL = f"""WITH {ORDERS_SILVER_CTE}
SELECT status, CAST(count(*) AS BIGINT) AS orders, {_round2('sum(quantity * unit_price)')} AS total_revenue
FROM orders_silver GROUP BY status"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""WITH {ORDERS_SILVER_CTE}, {CUSTOMERS_SILVER_CTE}
SELECT c.customer_id, c.name, c.country, CAST(count(o.order_id) AS BIGINT) AS orders,
       {_round2('sum(o.quantity * o.unit_price)')} AS total_revenue,
       min(o.order_date) AS first_order, max(o.order_date) AS last_order
FROM customers_silver c LEFT JOIN orders_silver o ON o.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL GROUP BY c.customer_id, c.name, c.country"""

PAYMENTS_BY_METHOD_DAY_SQL = f"""WITH {PAYMENTS_SILVER_CTE}
SELECT CAST(paid_at AS DATE) AS day, method, CAST(count(*) AS BIGINT) AS payments,
       {_round2('sum(amount)')} AS total_amount
FROM payments_silver GROUP BY ALL"""

ORDER_PAYMENT_BALANCE_SQL = f"""WITH {ORDERS_SILVER_CTE}, {PAYMENTS_SILVER_CTE}, p AS (
  SELECT order_id, sum(amount) AS paid_raw, CAST(count(*) AS BIGINT) AS payments
  FROM payments_silver WHERE order_id IS NOT NULL GROUP BY order_id
), j AS (
  SELECT o.order_id, o.customer_id, {_round2('o.quantity * o.unit_price')} AS order_value,
         {_round2('p.paid_raw')} AS paid, p.payments
  FROM orders_silver o JOIN p ON o.order_id = p.order_id
)
SELECT order_id, customer_id, order_value, paid, payments, {_round2('paid - order_value')} AS balance FROM j"""

HOT_CUSTOMER_SHARE_SQL = f"""WITH {typed_records_cte('orders', 'order_rows', ORDERS_COLUMNS)}, c AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS records FROM orders_typed GROUP BY customer_id
)
SELECT customer_id, records, records / (SELECT sum(records) FROM c) AS share FROM c
WHERE records / (SELECT sum(records) FROM c) >= 0.01"""

UNPAID_ORDERS_SQL = f"""WITH {ORDERS_SILVER_CTE}, {PAYMENTS_SILVER_CTE}
SELECT order_id, customer_id, order_date, status, {_round2('quantity * unit_price')} AS order_value
FROM orders_silver o
WHERE NOT EXISTS (SELECT 1 FROM payments_silver p WHERE p.order_id = o.order_id)"""

ORPHAN_PAYMENTS_SQL = f"""WITH {ORDERS_SILVER_CTE}, {PAYMENTS_SILVER_CTE}
SELECT payment_id, order_id, amount, paid_at FROM payments_silver p
WHERE p.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM orders_silver o WHERE o.order_id = p.order_id)"""

ORDERS_UNKNOWN_CUSTOMER_SQL = f"""WITH {ORDERS_SILVER_CTE}, {CUSTOMERS_SILVER_CTE}
SELECT order_id, customer_id, order_date FROM orders_silver o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers_silver c WHERE c.customer_id = o.customer_id)"""

REFERENTIAL_INTEGRITY_REPORT_SQL = f"""WITH {ORDERS_SILVER_CTE}, {CUSTOMERS_SILVER_CTE}, {PAYMENTS_SILVER_CTE}, r AS (
  SELECT 'order_customer' AS relation, CAST(count(*) AS BIGINT) AS child_rows,
         CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_refs,
         CAST(count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN
              (SELECT customer_id FROM customers_silver WHERE customer_id IS NOT NULL)) AS BIGINT) AS unmatched
  FROM orders_silver
  UNION ALL
  SELECT 'payment_order', CAST(count(*) AS BIGINT),
         CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT),
         CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN
              (SELECT order_id FROM orders_silver)) AS BIGINT)
  FROM payments_silver
)
SELECT *, null_refs = 0 AND unmatched = 0 AS passed FROM r"""


def _rules(feed: str, key: str, money: str | None) -> str:
    money_rule = (
        f"UNION ALL SELECT '{feed}', 'money_non_negative', CAST(count(*) FILTER (WHERE {money} < 0) AS BIGINT), "
        f"CAST(count(*) AS BIGINT) FROM {feed}_silver"
        if money
        else ""
    )
    return f"""SELECT '{feed}' AS feed, 'key_not_null' AS rule, CAST(count(*) FILTER (WHERE {key} IS NULL) AS BIGINT) AS violations,
         CAST(count(*) AS BIGINT) AS total_rows FROM {feed}_silver
  UNION ALL SELECT '{feed}', 'key_unique', CAST(count(*) - count(DISTINCT {key}) - max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) AS BIGINT),
         CAST(count(*) AS BIGINT) FROM {feed}_silver
  {money_rule}"""


SILVER_QUALITY_REPORT_SQL = f"""WITH {ORDERS_SILVER_CTE}, {CUSTOMERS_SILVER_CTE}, {PAYMENTS_SILVER_CTE}, r AS (
  {_rules('orders', 'order_id', 'unit_price')}
  UNION ALL {_rules('customers', 'customer_id', None)}
  UNION ALL {_rules('payments', 'payment_id', 'amount')}
)
SELECT *, violations = 0 AS passed FROM r"""

ORDERS_QUALITY_GATE_SQL = f"""WITH {ORDERS_SILVER_CTE}, r AS (
  SELECT 'order_id_not_null' AS rule, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS violations,
         CAST(count(*) AS BIGINT) AS total_rows FROM orders_silver
  UNION ALL SELECT 'order_id_unique', CAST(count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS BIGINT),
         CAST(count(*) AS BIGINT) FROM orders_silver
  UNION ALL SELECT 'unit_price_non_negative', CAST(count(*) FILTER (WHERE unit_price < 0) AS BIGINT),
         CAST(count(*) AS BIGINT) FROM orders_silver
)
SELECT *, violations = 0 AS passed FROM r"""

QUERIES = {
    "orders_silver": ORDERS_SILVER_SQL,
    "customers_silver": CUSTOMERS_SILVER_SQL,
    "payments_silver": PAYMENTS_SILVER_SQL,
    "revenue_by_customer": REVENUE_BY_CUSTOMER_SQL,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE_SQL,
    "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "revenue_by_month": REVENUE_BY_MONTH_SQL,
    "revenue_by_product": REVENUE_BY_PRODUCT_SQL,
    "order_status_summary": ORDER_STATUS_SUMMARY_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "payments_by_method_day": PAYMENTS_BY_METHOD_DAY_SQL,
    "order_payment_balance": ORDER_PAYMENT_BALANCE_SQL,
    "hot_customer_share": HOT_CUSTOMER_SHARE_SQL,
    "unpaid_orders": UNPAID_ORDERS_SQL,
    "orphan_payments": ORPHAN_PAYMENTS_SQL,
    "orders_unknown_customer": ORDERS_UNKNOWN_CUSTOMER_SQL,
    "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT_SQL,
    "silver_quality_report": SILVER_QUALITY_REPORT_SQL,
    "orders_quality_gate": ORDERS_QUALITY_GATE_SQL,
}
