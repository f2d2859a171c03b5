"""Reference SQL for the inventory pipelines, written for DuckDB over the stored tables."""

_POSITIONS = """
WITH st AS (
  SELECT list_id AS status_id, list_item_name AS status FROM erp_lists WHERE list_type = 'item_status'
), loc AS (
  SELECT list_id AS location_id, list_item_name AS location FROM erp_lists WHERE list_type = 'location'
), stocked AS (
  SELECT i.item_id, i.name AS item_name, st.status, i.weight AS unit_cube
  FROM erp_items i JOIN st ON st.status_id = i.status_id
  WHERE i.isinactive = 'No' AND i.status_id IS NOT NULL AND i.status_id NOT IN (5, 8, 9, 10, 11, 12)
    AND st.status IN ('Tier 1 Seller', 'Current', 'Close Out')
), cost AS (
  SELECT item_id, avg(CAST(item_unit_price AS DOUBLE)) AS cost FROM erp_item_prices
  WHERE item_price_id = 102 AND isinactive = 'No' AND item_unit_price IS NOT NULL AND item_unit_price <> 0
  GROUP BY item_id
), pos AS (
  SELECT s.item_id, s.item_name, s.status, loc.location, k.available_count, s.unit_cube
  FROM erp_item_stock k
  JOIN loc ON loc.location_id = k.location_id
  JOIN stocked s ON s.item_id = k.item_id
  WHERE k.available_count > 0 AND loc.location NOT LIKE '%In Transit%'
), per_item AS (
  SELECT item_id, item_name, min(status) AS status, max(unit_cube) AS unit_cube,
         coalesce(avg(available_count) FILTER (WHERE location = 'CA-F'), 0) AS ca_inv,
         coalesce(avg(available_count) FILTER (WHERE location = 'IL-S'), 0) AS il_inv,
         bool_or(location = 'CA-F') AS ca_held, bool_or(location = 'IL-S') AS il_held
  FROM pos GROUP BY item_id, item_name
), summary AS (
  SELECT p.item_id, p.item_name, p.status, p.ca_inv, p.il_inv, p.ca_inv + p.il_inv AS inventory,
         CASE WHEN ca_held THEN coalesce(unit_cube, 0) ELSE 0 END AS ca_cub,
         CASE WHEN il_held THEN coalesce(unit_cube, 0) ELSE 0 END AS il_cub,
         p.ca_inv * coalesce(unit_cube, 0) AS ca_cub_w, p.il_inv * coalesce(unit_cube, 0) AS il_cub_w,
         c.cost
  FROM per_item p LEFT JOIN cost c ON c.item_id = p.item_id
)
"""

_SHIPMENTS = """
, hdr AS (
  SELECT transaction_id, entity_id, transaction_type, status, trandate FROM erp_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_modified DESC) = 1
), ln AS (
  SELECT DISTINCT transaction_id, transaction_line_id, item_id, location_id, item_count, account_id
  FROM erp_lines
), ship AS (
  SELECT l.item_id, loc.location, CAST(h.trandate AS DATE) AS day
  FROM ln l JOIN hdr h ON h.transaction_id = l.transaction_id
  JOIN erp_items i ON i.item_id = l.item_id
  LEFT JOIN loc ON loc.location_id = l.location_id
  WHERE h.transaction_type = 'Item Fulfillment' AND h.status = 'Shipped' AND h.entity_id IS NOT NULL
    AND h.trandate < TIMESTAMP '2020-07-01 00:00:00' AND l.item_count < 0 AND l.account_id = 123
    AND i.isinactive = 'No' AND i.status_id IS NOT NULL AND i.status_id NOT IN (5, 8, 9, 10, 11, 12)
), last AS (
  SELECT a.item_id, i.name AS item_name, st.status, a.last_date
  FROM (SELECT item_id,
               max(day) FILTER (WHERE location IN ('CA-F', 'IL-S', 'CG-ER', 'CG-CAN')) AS last_date,
               count(DISTINCT location) AS n_loc
        FROM ship GROUP BY item_id) a
  JOIN erp_items i ON i.item_id = a.item_id
  LEFT JOIN st ON st.status_id = i.status_id
  WHERE a.last_date IS NOT NULL OR a.n_loc >= 2
)
"""

STOCK_POSITIONS_SQL = _POSITIONS + """
SELECT p.item_id, p.item_name, p.status, p.location, p.available_count, p.unit_cube, c.cost
FROM pos p LEFT JOIN cost c ON c.item_id = p.item_id
"""

WAREHOUSE_SUMMARY_SQL = _POSITIONS + """
SELECT item_id, item_name, status, ca_inv, il_inv, inventory, ca_cub, il_cub, ca_cub + il_cub AS cubic_feet, cost
FROM summary
"""

WAREHOUSE_SUMMARY_WEIGHTED_SQL = _POSITIONS + """
SELECT item_id, ca_inv, il_inv, ca_cub_w AS ca_cub, il_cub_w AS il_cub, ca_cub_w + il_cub_w AS cubic_feet
FROM summary
"""

STOCK_BY_LOCATION_WIDE_SQL = _POSITIONS + """
SELECT item_id,
  avg(available_count) FILTER (WHERE location = 'CA-F') AS ca_f,
  avg(available_count) FILTER (WHERE location = 'IL-S') AS il_s,
  avg(available_count) FILTER (WHERE location = 'CG-ER') AS cg_er,
  avg(available_count) FILTER (WHERE location = 'CG-CAN') AS cg_can,
  avg(available_count) FILTER (WHERE location = 'NJ-Overflow') AS nj_overflow,
  avg(available_count) FILTER (WHERE location = 'TX-Returns') AS tx_returns,
  avg(available_count) FILTER (WHERE location = 'Drop Ship') AS drop_ship
FROM pos
WHERE location IN ('CA-F', 'IL-S', 'CG-ER', 'CG-CAN', 'NJ-Overflow', 'TX-Returns', 'Drop Ship')
GROUP BY item_id
"""

INVENTORY_VALUE_SQL = _POSITIONS + """
SELECT item_id, inventory, cost, inventory * cost AS value FROM summary
"""

LAST_FULFILMENT_SQL = _POSITIONS + _SHIPMENTS + """
SELECT item_id, item_name, status, last_date FROM last
"""

LAST_SHIP_BY_LOCATION_WIDE_SQL = _POSITIONS + _SHIPMENTS + """
SELECT item_id, ca_f, il_s, cg_er, cg_can, greatest(ca_f, il_s, cg_er, cg_can) AS last_any
FROM (SELECT item_id,
        max(day) FILTER (WHERE location = 'CA-F') AS ca_f,
        max(day) FILTER (WHERE location = 'IL-S') AS il_s,
        max(day) FILTER (WHERE location = 'CG-ER') AS cg_er,
        max(day) FILTER (WHERE location = 'CG-CAN') AS cg_can
      FROM ship WHERE location IN ('CA-F', 'IL-S', 'CG-ER', 'CG-CAN') GROUP BY item_id)
"""

INVENTORY_AGING_SQL = _POSITIONS + _SHIPMENTS + """
SELECT coalesce(s.item_name, f.item_name) AS Itemnumber, coalesce(s.status, f.status) AS Status,
       s.ca_inv AS CA_Inv, s.il_inv AS IL_Inv, s.inventory AS Inventory,
       s.ca_cub AS CA_Cub, s.il_cub AS IL_Cub, s.ca_cub + s.il_cub AS CubicFeet, s.cost AS Cost,
       f.item_name AS Itemname, f.last_date AS lastfulfill,
       CAST(DATE '2020-07-01' - f.last_date AS DOUBLE) AS diff
FROM summary s FULL OUTER JOIN last f ON s.item_id = f.item_id
"""

SLOW_MOVING_STOCK_SQL = _POSITIONS + _SHIPMENTS + """
SELECT s.item_id, s.item_name, s.status, s.inventory, s.cost, s.inventory * s.cost AS value,
       f.last_date, CAST(DATE '2020-07-01' - f.last_date AS INTEGER) AS days_since
FROM summary s LEFT JOIN (SELECT item_id, max(day) AS last_date FROM ship GROUP BY item_id) f ON f.item_id = s.item_id
WHERE s.inventory > 0 AND (f.last_date IS NULL OR DATE '2020-07-01' - f.last_date >= 90)
"""

