"""Expected-result SQL (DuckDB dialect) for the incremental jobs: the tables they must hold
after every landed file has been merged, computed in one pass."""

from __future__ import annotations

from feedline.plans.retail_sql import CUSTOMERS_COLUMNS, ORDERS_COLUMNS, PAYMENTS_COLUMNS, typed_records_cte


def _latest(feed: str, table: str, cols, drop_null_key: bool) -> str:
    key = cols[0][0]
    names = ", ".join(n for n, _ in cols)
    where = f"WHERE {key} IS NOT NULL" if drop_null_key else ""
    return f"""WITH {typed_records_cte(feed, table, cols)}
SELECT {names}, landed_at FROM {feed}_typed {where}
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY landed_at DESC, file_id DESC, row_no DESC) = 1"""


ORDERS_SILVER_UPSERT_SQL = _latest("orders", "order_rows", ORDERS_COLUMNS, True)
CUSTOMERS_UPSERT_SQL = _latest("customers", "customer_rows", CUSTOMERS_COLUMNS, False)
PAYMENTS_UPSERT_SQL = _latest("payments", "payment_rows", PAYMENTS_COLUMNS, False)

CUSTOMERS_HISTORY_SQL = f"""WITH {typed_records_cte('customers', 'customer_rows', CUSTOMERS_COLUMNS)}, s AS (
  SELECT *, lag(struct_pack(name, email, country, signup_date)) OVER w AS prev,
         struct_pack(name, email, country, signup_date) AS cur
  FROM customers_typed WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, file_id, row_no)
), f AS (
  SELECT *, CASE WHEN prev IS NULL OR prev IS DISTINCT FROM cur THEN 1 ELSE 0 END AS is_new FROM s
), v AS (
  SELECT *, sum(is_new) OVER (PARTITION BY customer_id ORDER BY landed_at, file_id, row_no ROWS UNBOUNDED PRECEDING) AS version FROM f
), firsts AS (SELECT * FROM v WHERE is_new = 1)
SELECT customer_id, CAST(version AS INTEGER) AS version, name, email, country, signup_date, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM firsts"""

REVENUE_FROM_UPSERT_SQL = f"""WITH u AS ({ORDERS_SILVER_UPSERT_SQL})
SELECT customer_id, CAST(round(CAST(CAST(sum(quantity * unit_price) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS total_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM u GROUP BY customer_id"""

QUERIES = {
}
