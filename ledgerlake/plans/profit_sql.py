"""Reference SQL for account profit and stock age, written for DuckDB over the stored tables."""

_BASE = """
WITH hdr AS (
  SELECT * FROM erp_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_modified DESC) = 1
), ln AS (
  SELECT DISTINCT * FROM erp_lines
), costs AS (
  SELECT item_id, avg(item_unit_price::DOUBLE) AS unit_cost FROM erp_item_prices
  WHERE item_price_id = 102 AND isinactive = 'No' AND item_unit_price <> 0 GROUP BY item_id
)
"""

ACCOUNT_PROFIT_SQL = _BASE + """
, moved AS (
  SELECT h.entity_id, date_trunc('month', h.trandate)::DATE AS month, e.name AS account, l.item_count, c.unit_cost,
         CASE WHEN l.item_count < 0 THEN -l.amount ELSE 0 END AS sold, CASE WHEN l.item_count > 0 THEN l.amount ELSE 0 END AS returned
  FROM ln l JOIN hdr h USING (transaction_id) JOIN erp_entities e ON e.entity_id = h.entity_id LEFT JOIN costs c ON c.item_id = l.item_id
  WHERE l.amount IS NOT NULL
    AND (l.item_count < 0 AND (h.transaction_type = 'Cash Sale' OR h.transaction_type = 'Invoice' AND h.status IN ('Open', 'Paid In Full'))
         OR l.item_count > 0 AND h.transaction_type = 'Return Authorization' AND h.status = 'Refunded')
), sums AS (
  SELECT entity_id, month, account, sum(sold) AS revenue, sum(returned) AS refunds, coalesce(sum(-item_count * unit_cost), 0) AS cost,
         coalesce(sum(sold - returned) FILTER (unit_cost IS NULL), 0) AS uncosted
  FROM moved GROUP BY ALL
)
SELECT entity_id, month, account, revenue::DECIMAL(38,2) AS revenue, refunds::DECIMAL(38,2) AS refunds, cost,
       (revenue - refunds)::DOUBLE - cost AS profit, uncosted::DECIMAL(38,2) AS uncosted
FROM sums
"""

STOCK_AGE_SQL = _BASE + """
, held AS (
  SELECT s.item_id, s.location_id, avg(s.available_count) AS stock
  FROM erp_item_stock s JOIN erp_lists l ON l.list_id = s.location_id AND l.list_type = 'location'
  WHERE s.available_count > 0 AND NOT contains(l.list_item_name, 'In Transit') AND s.item_id IN (
    SELECT i.item_id FROM erp_items i JOIN erp_lists t ON t.list_id = i.status_id AND t.list_type = 'item_status'
    WHERE i.isinactive = 'No' AND i.status_id NOT IN (5, 8, 9, 10, 11, 12) AND t.list_item_name IN ('Tier 1 Seller', 'Current', 'Close Out'))
  GROUP BY ALL
), came AS (
  SELECT l.item_id, l.location_id, h.trandate::DATE AS received, sum(l.item_count) AS n
  FROM ln l JOIN hdr h USING (transaction_id)
  WHERE l.item_count > 0 AND l.account_id = 123 AND h.transaction_type = 'Item Receipt' AND h.trandate < TIMESTAMP '2021-01-01' GROUP BY ALL
  UNION ALL
  SELECT item_id, location_id, NULL, 1e15 FROM held
), layers AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY item_id, location_id ORDER BY received DESC NULLS LAST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
  FROM came
)
SELECT item_id, location_id, received, date_diff('day', received, DATE '2021-01-01')::INT AS age_days,
       least(n, stock - later) AS units, least(n, stock - later) * unit_cost AS value
FROM held JOIN layers USING (item_id, location_id) LEFT JOIN costs USING (item_id) WHERE stock > later
"""
