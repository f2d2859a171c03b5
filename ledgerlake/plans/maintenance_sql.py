"""Reference SQL for ERP table maintenance, written for DuckDB over the stored tables."""

TRANSACTIONS_AS_OF_SQL = """
SELECT transaction_id, tranid, entity_id, transaction_type, status, trandate, created_from, last_modified
FROM erp_transactions
WHERE last_modified <= TIMESTAMP '2020-07-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_modified DESC) = 1
"""

ERP_TRANSACTIONS_UPSERT_SQL = """
SELECT transaction_id, tranid, entity_id, transaction_type, status, trandate, created_from, last_modified
FROM erp_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_modified DESC) = 1
"""

ERP_LINES_UPSERT_SQL = """
SELECT DISTINCT transaction_id, transaction_line_id, item_id, location_id, account_id, item_count, amount
FROM erp_lines
"""

ERP_LINES_VALIDATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM erp_lines)
SELECT transaction_id, transaction_line_id,
  CASE WHEN transaction_id NOT IN (SELECT transaction_id FROM erp_transactions) THEN 'no_header'
       WHEN item_id NOT IN (SELECT item_id FROM erp_items) THEN 'unknown_item'
       WHEN location_id IS NOT NULL
            AND location_id NOT IN (SELECT list_id FROM erp_lists WHERE list_type = 'location')
         THEN 'unknown_location'
       WHEN item_count IS NULL THEN 'null_count' END AS reason
FROM l
WHERE transaction_id NOT IN (SELECT transaction_id FROM erp_transactions)
   OR item_id NOT IN (SELECT item_id FROM erp_items)
   OR (location_id IS NOT NULL
       AND location_id NOT IN (SELECT list_id FROM erp_lists WHERE list_type = 'location'))
   OR item_count IS NULL
"""

ORDER_RECONCILIATION_SQL = """
WITH hdr AS (
  SELECT * FROM erp_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_modified DESC) = 1
), ln AS (
  SELECT DISTINCT transaction_id, transaction_line_id, item_id, account_id, -item_count AS units FROM erp_lines WHERE item_count < 0
), moved AS (
  SELECT h.transaction_id AS order_id, item_id, units AS ordered, 0.0 AS shipped, 0.0 AS invoiced
  FROM hdr h JOIN ln USING (transaction_id) WHERE transaction_type = 'Sales Order'
  UNION ALL
  SELECT created_from, item_id, 0.0, units, 0.0 FROM hdr JOIN ln USING (transaction_id)
  WHERE transaction_type = 'Item Fulfillment' AND status = 'Shipped' AND account_id = 123 AND created_from IS NOT NULL
  UNION ALL
  SELECT created_from, item_id, 0.0, 0.0, units FROM hdr JOIN ln USING (transaction_id)
  WHERE transaction_type = 'Invoice' AND status IN ('Open', 'Paid In Full') AND created_from IS NOT NULL
)
SELECT order_id, item_id, any_value(o.tranid) AS so_number, any_value(o.status) AS order_status,
       sum(ordered) AS ordered, sum(shipped) AS shipped, sum(invoiced) AS invoiced
FROM moved LEFT JOIN hdr o ON o.transaction_id = order_id AND o.transaction_type = 'Sales Order'
GROUP BY order_id, item_id
"""
