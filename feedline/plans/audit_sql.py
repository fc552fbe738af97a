"""Expected-result SQL (DuckDB dialect) for the audit and profiling jobs, over the landed
tables registered as views under their own names."""

from __future__ import annotations

from feedline.plans.retail_sql import (
    CUSTOMERS_COLUMNS,
    CUSTOMERS_SILVER_CTE,
    NORMALIZED_HEADER,
    ORDERS_COLUMNS,
    ORDERS_SILVER_CTE,
    PAYMENTS_COLUMNS,
    PAYMENTS_SILVER_CTE,
    _CAST,
    _clean,
    _field,
    typed_records_cte,
)

FEEDS = [
    ("orders", "order_rows", ORDERS_COLUMNS),
    ("customers", "customer_rows", CUSTOMERS_COLUMNS),
    ("payments", "payment_rows", PAYMENTS_COLUMNS),
]
ALL_TYPED = ", ".join(typed_records_cte(f, t, c) for f, t, c in FEEDS)

REPLAYED_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT r.file_id, r.row_no, f.feed, CAST(count(*) AS BIGINT) AS times
FROM {table} r LEFT JOIN feed_files f USING (file_id) GROUP BY r.file_id, r.row_no, f.feed HAVING count(*) > 1"""
    for _, table, _ in FEEDS
)

RAGGED_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT r.file_id, r.row_no, f.feed, CAST(len(f.header) AS INTEGER) AS header_fields, CAST(len(r.fields) AS INTEGER) AS record_fields
FROM (SELECT DISTINCT ON (file_id, row_no) * FROM {table}) r JOIN feed_files f USING (file_id)
WHERE len(r.fields) <> len(f.header)"""
    for _, table, _ in FEEDS
)

EXACT_DUPLICATE_RECORDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, fields, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT file_id) AS BIGINT) AS files
FROM (SELECT DISTINCT ON (file_id, row_no) * FROM {table}) GROUP BY fields HAVING count(*) >= 2"""
    for feed, table, _ in FEEDS
)

LATE_ORDERS_SQL = f"""WITH {typed_records_cte('orders', 'order_rows', ORDERS_COLUMNS)}
SELECT file_id, row_no, order_id, order_date, landed_at,
       CAST(date_diff('day', order_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
FROM orders_typed
WHERE order_date IS NOT NULL AND date_diff('day', order_date, CAST(timezone('UTC', landed_at) AS DATE)) > 7"""

_KEYS = {"orders": "order_id", "customers": "customer_id", "payments": "payment_id"}

FILE_RECORD_COUNTS_SQL = f"""WITH {ALL_TYPED}
""" + "\nUNION ALL\n".join(
    f"""SELECT f.file_id, f.feed, f.landed_at, CAST(count(t.row_no) AS BIGINT) AS records,
       CAST(count(t.row_no) FILTER (WHERE t.{_KEYS[feed]} IS NULL) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT t.{_KEYS[feed]}) AS BIGINT) AS distinct_keys
FROM feed_files f LEFT JOIN {feed}_typed t ON t.file_id = f.file_id
WHERE f.feed = '{feed}' GROUP BY f.file_id, f.feed, f.landed_at"""
    for feed, _, _ in FEEDS
)

LAYER_ROW_COUNTS_SQL = f"""WITH {ORDERS_SILVER_CTE}, {CUSTOMERS_SILVER_CTE}, {PAYMENTS_SILVER_CTE}, c AS (
""" + "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed,
       (SELECT count(*) FROM feed_files WHERE feed = '{feed}') AS files,
       (SELECT count(*) FROM {feed}_typed) AS records,
       (SELECT count(*) FROM {feed}_typed WHERE {_KEYS[feed]} IS NULL) AS null_key_records,
       (SELECT count(*) FROM {feed}_silver) AS silver_rows"""
    for feed, _, _ in FEEDS
) + """
)
SELECT feed, CAST(files AS BIGINT) AS files, CAST(records AS BIGINT) AS records,
       CAST(null_key_records AS BIGINT) AS null_key_records, CAST(silver_rows AS BIGINT) AS silver_rows,
       CAST(records - silver_rows - CASE WHEN feed = 'orders' THEN null_key_records ELSE 0 END AS BIGINT) AS removed_duplicates
FROM c"""


def _columns(cols):
    return ", ".join(n for n, _ in cols)


CONFLICTING_VERSIONS_SQL = f"""WITH {ALL_TYPED}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, CAST({_KEYS[feed]} AS INTEGER) AS key_value,
       CAST(count(DISTINCT ({_columns(cols)})) AS BIGINT) AS versions,
       CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT file_id) AS BIGINT) AS files
FROM {feed}_typed WHERE {_KEYS[feed]} IS NOT NULL GROUP BY {_KEYS[feed]}
HAVING count(DISTINCT ({_columns(cols)})) >= 2"""
    for feed, _, cols in FEEDS
)


def _cleansed_cte(feed: str, table: str, cols) -> str:
    cleaned = ", ".join(f"{_clean(_field(n))} AS {n}" for n, _ in cols)
    return f"""{feed}_text AS (
  SELECT r.file_id, r.row_no, r.fields, {cleaned}
  FROM (SELECT DISTINCT ON (file_id, row_no) * FROM {table}) r
  JOIN (SELECT file_id, {NORMALIZED_HEADER} AS names FROM feed_files WHERE feed = '{feed}') f USING (file_id)
)"""


CAST_FAILURE_REPORT_SQL = "WITH " + ", ".join(_cleansed_cte(f, t, c) for f, t, c in FEEDS) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, '{n}' AS column_name, CAST(count({n}) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE {n} IS NOT NULL AND ({_CAST[t](n)}) IS NULL) AS BIGINT) AS failed,
       min({n}) FILTER (WHERE {n} IS NOT NULL AND ({_CAST[t](n)}) IS NULL) AS example
FROM {feed}_text"""
    for feed, _, cols in FEEDS
    for n, t in cols
    if t != "string"
)

_Q_CHECKED = {
    "orders": ["customer_id", "order_date", "quantity", "unit_price"],
    "customers": ["signup_date"],
    "payments": ["order_id", "amount", "paid_at"],
}


def _quarantine_sql(feed: str, table: str, cols) -> str:
    key = cols[0][0]
    checks = ", ".join(
        f"CASE WHEN {n} IS NOT NULL AND ({_CAST[t](n)}) IS NULL THEN '{n}' END" for n, t in cols if n in _Q_CHECKED[feed]
    )
    return f"""WITH {_cleansed_cte(feed, table, cols)}, r AS (
  SELECT file_id, row_no, fields, list_filter([
    CASE WHEN ({_CAST['int'](key)}) IS NULL THEN '{key}' END,
    {checks}
  ], lambda x: x IS NOT NULL) AS reasons
  FROM {feed}_text
)
SELECT file_id, row_no, reasons, fields FROM r WHERE len(reasons) > 0"""


ORDERS_QUARANTINE_SQL = _quarantine_sql("orders", "order_rows", ORDERS_COLUMNS)
CUSTOMERS_QUARANTINE_SQL = _quarantine_sql("customers", "customer_rows", CUSTOMERS_COLUMNS)
PAYMENTS_QUARANTINE_SQL = _quarantine_sql("payments", "payment_rows", PAYMENTS_COLUMNS)

FILE_HEADER_REPORT_SQL = f"""WITH c AS (
  SELECT feed, list(column_name ORDER BY col_no) AS contract FROM (SELECT DISTINCT ON (feed, col_no) * FROM feed_columns) GROUP BY feed
), n AS (SELECT file_id, feed, {NORMALIZED_HEADER} AS names FROM feed_files)
SELECT n.file_id, n.feed, n.names,
       list_filter(coalesce(c.contract, []), lambda x: NOT list_contains(n.names, x)) AS missing,
       list_filter(list_filter(n.names, lambda x: NOT list_contains(coalesce(c.contract, []), x)), lambda x, i: list_position(list_filter(n.names, lambda z: NOT list_contains(coalesce(c.contract, []), z)), x) = i) AS extra,
       list_filter(list_filter(n.names, lambda x, i: list_position(n.names, x) = i), lambda x: len(list_filter(n.names, lambda y: y = x)) > 1) AS duplicates,
       len(list_filter(coalesce(c.contract, []), lambda x: NOT list_contains(n.names, x))) = 0
         AND len(list_filter(list_filter(n.names, lambda x, i: list_position(n.names, x) = i), lambda x: len(list_filter(n.names, lambda y: y = x)) > 1)) = 0 AS conforms
FROM n LEFT JOIN c USING (feed)"""

HEADER_VARIANTS_SQL = f"""SELECT feed, header, CAST(count(*) AS BIGINT) AS files, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, {NORMALIZED_HEADER} AS normalized
FROM feed_files GROUP BY feed, header"""

def _text(n: str, t: str) -> str:
    if t == "double":
        return f"CAST(CAST(round(CAST(CAST({n} AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS VARCHAR)"
    if t == "timestamp":
        return f"strftime({n}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({n} AS VARCHAR)"


COLUMN_PROFILE_SQL = f"""WITH {ORDERS_SILVER_CTE}, {CUSTOMERS_SILVER_CTE}, {PAYMENTS_SILVER_CTE}
""" + "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, '{n}' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) - count({n}) AS BIGINT) AS null_count, CAST(count(DISTINCT {n}) AS BIGINT) AS distinct_count,
       {_text(f"min({n})", t)} AS min_value, {_text(f"max({n})", t)} AS max_value
FROM {feed}_silver"""
    for feed, _, cols in FEEDS
    for n, t in cols
)

QUERIES = {
    "column_profile": COLUMN_PROFILE_SQL,
    "replayed_records": REPLAYED_RECORDS_SQL,
    "ragged_records": RAGGED_RECORDS_SQL,
    "exact_duplicate_records": EXACT_DUPLICATE_RECORDS_SQL,
    "late_orders": LATE_ORDERS_SQL,
    "file_record_counts": FILE_RECORD_COUNTS_SQL,
    "layer_row_counts": LAYER_ROW_COUNTS_SQL,
    "conflicting_versions": CONFLICTING_VERSIONS_SQL,
    "cast_failure_report": CAST_FAILURE_REPORT_SQL,
    "orders_quarantine": ORDERS_QUARANTINE_SQL,
    "customers_quarantine": CUSTOMERS_QUARANTINE_SQL,
    "payments_quarantine": PAYMENTS_QUARANTINE_SQL,
    "file_header_report": FILE_HEADER_REPORT_SQL,
    "header_variants": HEADER_VARIANTS_SQL,
}
