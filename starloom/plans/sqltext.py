"""Shared SQL fragments for the statements that restate jobs in plain SQL.

The statements run on DuckDB over the raw extract tables, registered as
views under their table names; tests compare them with the Spark jobs.
"""

from __future__ import annotations

TS_FORMAT = "%Y-%m-%d %H:%M:%S"


def ts(col: str) -> str:
    """SQL for strict parsing of timestamp text (NULL when malformed)."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
        f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN CAST(try_strptime({col}, '{TS_FORMAT}') AS TIMESTAMP) END"
    )


def dec(col: str) -> str:
    """SQL for decimal text with an optional decimal comma."""
    return f"TRY_CAST(replace({col}, ',', '.') AS DECIMAL(20,2))"


# Staged orders (newest row per order_id) with parsed instants, kept when the
# purchase text is valid: the CTE named "orders_v".
VALID_ORDERS_CTE = f"""
latest_orders AS (
  SELECT * FROM order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), parsed_orders AS (
  SELECT *, {ts('order_purchase_timestamp')} AS purchase_ts,
         {ts('order_approved_at')} AS approved_ts,
         {ts('order_delivered_carrier_date')} AS carrier_ts,
         {ts('order_delivered_customer_date')} AS delivered_ts,
         {ts('order_estimated_delivery_date')} AS estimated_ts
  FROM latest_orders
), orders_v AS (
  SELECT *, CAST(date_trunc('month', purchase_ts) AS DATE) AS month,
         delivered_ts IS NOT NULL AS is_delivered,
         CAST(date_sub('day', purchase_ts, delivered_ts) AS INTEGER) AS delivery_days
  FROM parsed_orders WHERE purchase_ts IS NOT NULL
)"""

# Staged customers (newest row per customer_id): the CTE named "customers_v".
STAGED_CUSTOMERS_CTE = """
customers_v AS (
  SELECT * FROM customer_feed
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) = 1
)"""

# Distinct order lines with typed price and freight: the CTE named "lines_v".
LINES_CTE = f"""
lines_v AS (
  SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, product_id, seller_id,
         {dec('price')} AS price, {dec('freight_value')} AS freight
  FROM order_lines
)"""

# Newest catalog row per product: the CTE named "products_v".
PRODUCTS_CTE = """
products_v AS (
  SELECT * FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY extracted_at DESC) = 1
)"""
