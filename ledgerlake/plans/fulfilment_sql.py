"""Reference SQL for stock against orders, written for DuckDB over the stored tables."""

_BASE = """
WITH hdr AS (
  SELECT * FROM erp_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_modified DESC) = 1
), ln AS (
  SELECT DISTINCT transaction_id, transaction_line_id, item_id, location_id, account_id, -item_count AS units
  FROM erp_lines WHERE item_count < 0
), held AS (
  SELECT s.item_id, s.location_id, avg(s.available_count) AS stock
  FROM erp_item_stock s JOIN erp_lists l ON l.list_id = s.location_id AND l.list_type = 'location'
  WHERE s.available_count > 0 AND NOT contains(l.list_item_name, 'In Transit') GROUP BY ALL
)
"""

OPEN_ORDER_ALLOCATION_SQL = _BASE + """
, queue AS (
  SELECT l.*, coalesce(h2.stock, 0) AS stock,
         coalesce(sum(units) OVER (PARTITION BY l.item_id, l.location_id ORDER BY h.trandate, l.transaction_id, l.transaction_line_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM ln l JOIN hdr h USING (transaction_id) JOIN erp_items i ON i.item_id = l.item_id
  LEFT JOIN held h2 ON h2.item_id = l.item_id AND h2.location_id = l.location_id
  WHERE h.transaction_type = 'Sales Order' AND h.status = 'Pending Fulfillment' AND i.type_name = 'Inventory Item'
)
SELECT transaction_id, transaction_line_id, item_id, location_id, units AS ordered,
       least(units, greatest(stock - before, 0)) AS allocated, units - least(units, greatest(stock - before, 0)) AS short
FROM queue
"""

DAYS_OF_COVER_SQL = _BASE + """
, items AS (
  SELECT item_id FROM erp_items WHERE isinactive = 'No' AND status_id IS NOT NULL AND replaced_for_old_item IS NULL
), sold AS (
  SELECT l.item_id, h.trandate::DATE AS day, sum(l.units) AS units FROM ln l JOIN hdr h USING (transaction_id)
  WHERE h.transaction_type = 'Item Fulfillment' AND h.status = 'Shipped' AND h.entity_id IS NOT NULL AND l.account_id = 123
    AND h.trandate > TIMESTAMP '2020-01-01' AND h.trandate < TIMESTAMP '2020-12-01' GROUP BY ALL
), chosen AS (
  SELECT item_id, coalesce(s.stock, 0) AS stock FROM items
  LEFT JOIN (SELECT item_id, sum(stock) AS stock FROM held GROUP BY item_id) s USING (item_id)
  WHERE s.stock > 0 OR item_id IN (SELECT item_id FROM sold)
), every_day AS (
  SELECT c.item_id, c.stock, d.day::DATE AS day, coalesce(s.units, 0) AS units
  FROM chosen c CROSS JOIN generate_series(DATE '2020-01-01', DATE '2020-11-30', INTERVAL 1 DAY) AS d(day)
  LEFT JOIN sold s ON s.item_id = c.item_id AND s.day = d.day::DATE
), stretches AS (
  SELECT *, avg(units) OVER w AS pace, count(*) OVER w AS days FROM every_day
  WINDOW w AS (PARTITION BY item_id ORDER BY day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
), figures AS (
  SELECT item_id, stock, avg(units) FILTER (day >= DATE '2020-11-03') AS daily_mean,
         stddev_samp(units) FILTER (day >= DATE '2020-11-03') AS daily_sd, max(pace) FILTER (days = 28) AS peak_mean
  FROM stretches GROUP BY item_id, stock
)
SELECT *, CASE WHEN daily_mean > 0 THEN stock / daily_mean END AS cover_days, CASE WHEN peak_mean > 0 THEN stock / peak_mean END AS peak_cover_days
FROM figures
"""
