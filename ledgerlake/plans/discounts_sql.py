"""Reference SQL for the discount pipelines, written for DuckDB over the stored tables.

The tests run these statements against views named after the tables and compare
the results with the Spark pipelines in ``ledgerlake.plans.discounts``.
"""

# Invoice lines with channel, list price and status; {window} restricts trandate.
_CLASSIFIED_LINES = """
WITH hdr AS (
  SELECT transaction_id, entity_id, transaction_type, status, trandate
  FROM erp_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_modified DESC) = 1
), ln AS (
  SELECT DISTINCT transaction_id, transaction_line_id, item_id, location_id, item_count, amount
  FROM erp_lines
), chan AS (
  SELECT DISTINCT name AS channel FROM erp_item_prices WHERE item_price_id BETWEEN 2 AND 13
), lp AS (
  SELECT item_id, name AS channel, min(item_unit_price) AS list_price
  FROM erp_item_prices
  WHERE item_price_id BETWEEN 2 AND 13 AND isinactive = 'No' AND item_unit_price IS NOT NULL
  GROUP BY item_id, name
), lines AS (
  SELECT l.transaction_id, l.transaction_line_id, h.entity_id, e.name AS account,
         l.item_id, i.name AS item_name, abs(l.item_count) AS qty, -l.amount AS revenue,
         h.trandate, c.channel, p.list_price,
         CASE WHEN i.isinactive = 'No' THEN s.list_item_name END AS status
  FROM ln l
  JOIN hdr h ON h.transaction_id = l.transaction_id
  JOIN erp_entities e ON e.entity_id = h.entity_id
  JOIN erp_items i ON i.item_id = l.item_id
  LEFT JOIN erp_lists s ON s.list_type = 'item_status' AND s.list_id = i.status_id
  LEFT JOIN chan c ON c.channel = e.price_level
  LEFT JOIN lp p ON p.item_id = l.item_id AND p.channel = c.channel
  WHERE h.transaction_type = 'Invoice' AND h.status IN ('Open', 'Paid In Full')
    AND {window}
    AND e.price_level IS NOT NULL AND l.amount IS NOT NULL
    AND l.location_id IN (SELECT list_id FROM erp_lists WHERE list_type = 'location')
), d AS (
  SELECT *,
         CAST(list_price * CAST(qty AS DECIMAL(20,2)) - revenue AS DECIMAL(38,2)) AS discount,
         coalesce(status IN ('Close Out', 'Discontinued', 'Non-Replenishable (via DI)')
                  AND channel NOT IN ('Retail (Driftwood Trade)', 'Retail (Driftwood Drop Ship)',
                                      'Retail (Driftwood Import)', 'Dot Com (Everstore)'), false) AS is_closeout
  FROM lines
), cls AS (
  SELECT *,
    CAST(CASE WHEN channel IS NULL THEN 0
              WHEN list_price IS NULL OR qty IS NULL THEN NULL
              WHEN is_closeout THEN 0 ELSE discount END AS DECIMAL(38,2)) AS promotion,
    CAST(CASE WHEN channel IS NULL THEN 0
              WHEN list_price IS NULL OR qty IS NULL THEN NULL
              WHEN is_closeout THEN discount ELSE 0 END AS DECIMAL(38,2)) AS close_out,
    (channel IS NOT NULL AND list_price IS NULL) AS unpriced
  FROM d
), counted AS (
  SELECT * FROM cls WHERE channel IS NULL OR promotion IS NOT NULL
)
"""

_REPORT_WINDOW = ("h.trandate BETWEEN TIMESTAMP '2020-06-01 00:00:00' "
                  "AND TIMESTAMP '2020-07-01 00:00:00'")
_ALL_DATES = "true"

INVOICE_LINES_SQL = _CLASSIFIED_LINES.format(window=_REPORT_WINDOW) + """
SELECT transaction_id, transaction_line_id, entity_id, account, item_id, item_name, qty, revenue
FROM cls
"""

PRICED_INVOICE_LINES_SQL = _CLASSIFIED_LINES.format(window=_REPORT_WINDOW) + """
SELECT transaction_id, transaction_line_id, account, item_id, qty, revenue, channel, list_price
FROM cls
"""

CLASSIFIED_DISCOUNT_LINES_SQL = _CLASSIFIED_LINES.format(window=_REPORT_WINDOW) + """
SELECT transaction_id, transaction_line_id, account, channel, status, promotion, close_out, unpriced
FROM cls
"""

DISCOUNT_REPORT_SQL = _CLASSIFIED_LINES.format(window=_REPORT_WINDOW) + """
SELECT account, CAST(sum(promotion) AS DECIMAL(38,2)) AS event_promotion,
       CAST(sum(close_out) AS DECIMAL(38,2)) AS close_out_discount
FROM counted GROUP BY account
"""

UNPRICED_ITEMS_BY_CHANNEL_SQL = _CLASSIFIED_LINES.format(window=_REPORT_WINDOW) + """
SELECT channel, item_id, item_name, count(*) AS lines, sum(qty) AS units
FROM cls WHERE unpriced GROUP BY channel, item_id, item_name
"""

INVOICE_STATUS_FREQUENCIES_SQL = _CLASSIFIED_LINES.format(window=_REPORT_WINDOW) + """
SELECT status, count(*) AS lines FROM cls WHERE status IS NOT NULL GROUP BY status
"""

DISCOUNT_HISTORY_SQL = _CLASSIFIED_LINES.format(window=_ALL_DATES) + """
SELECT CAST(trandate AS DATE) AS report_date, account,
       CAST(sum(promotion) AS DECIMAL(38,2)) AS event_promotion,
       CAST(sum(close_out) AS DECIMAL(38,2)) AS close_out_discount
FROM counted GROUP BY CAST(trandate AS DATE), account
"""

STORED_REPORT_LOOKUP_SQL = _CLASSIFIED_LINES.format(window=_ALL_DATES) + """
SELECT account, CAST(sum(promotion) AS DECIMAL(38,2)) AS event_promotion,
       CAST(sum(close_out) AS DECIMAL(38,2)) AS close_out_discount
FROM counted WHERE CAST(trandate AS DATE) = DATE '2020-06-15' GROUP BY account
"""

MONTHLY_DISCOUNT_BY_CHANNEL_SQL = _CLASSIFIED_LINES.format(window=_ALL_DATES) + """
SELECT CAST(date_trunc('month', trandate) AS DATE) AS month, channel,
       CAST(sum(promotion) AS DECIMAL(38,2)) AS event_promotion,
       CAST(sum(close_out) AS DECIMAL(38,2)) AS close_out_discount,
       count(*) AS lines
FROM counted GROUP BY 1, 2
"""

ITEM_NAME_COLLISIONS_SQL = """
SELECT name, list_sort(list(item_id)) AS item_ids, count(*) AS n
FROM erp_items GROUP BY name HAVING count(*) >= 2
"""

_HEADERS_NOW = """  SELECT transaction_id, entity_id, transaction_type, status, trandate
  FROM erp_transactions
  QUALIFY"""
_HEADERS_THEN = """  SELECT transaction_id, entity_id, transaction_type, status, trandate
  FROM erp_transactions WHERE last_modified <= TIMESTAMP '2020-07-01 00:00:00'
  QUALIFY"""
_DAILY = """
SELECT CAST(trandate AS DATE) AS report_date, account,
       CAST(sum(promotion) AS DECIMAL(38,2)) AS event_promotion,
       CAST(sum(close_out) AS DECIMAL(38,2)) AS close_out_discount
FROM counted GROUP BY CAST(trandate AS DATE), account
"""

DISCOUNT_RESTATEMENTS_SQL = (
    "WITH a AS (" + _CLASSIFIED_LINES.format(window=_ALL_DATES).replace(_HEADERS_NOW, _HEADERS_THEN)
    + _DAILY + "), b AS (" + _CLASSIFIED_LINES.format(window=_ALL_DATES) + _DAILY + """)
SELECT coalesce(a.report_date, b.report_date) AS report_date, coalesce(a.account, b.account) AS account,
       a.event_promotion AS promotion_then, b.event_promotion AS promotion_now,
       a.close_out_discount AS close_out_then, b.close_out_discount AS close_out_now
FROM a FULL OUTER JOIN b ON a.report_date = b.report_date AND a.account = b.account
WHERE a.event_promotion IS DISTINCT FROM b.event_promotion
   OR a.close_out_discount IS DISTINCT FROM b.close_out_discount
""")

DAILY_DISCOUNT_REPORT_SQL = DISCOUNT_REPORT_SQL.replace("2020-06-01", "2020-05-11").replace("2020-07-01", "2020-05-12")
