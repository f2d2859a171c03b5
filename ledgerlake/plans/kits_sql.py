"""Reference SQL for the kit pipelines, written for DuckDB over the stored tables."""

_BOM = """
WITH kits AS (
  SELECT item_id AS kit_id, name AS kit, members,
         coalesce(list_sum(list_transform(members, lambda m: coalesce(m.quantity, 0.0))), 0.0) AS kit_units
  FROM erp_items WHERE type_name = 'Kit/Package' AND isinactive = 'No'
), entries AS (
  SELECT kit_id, kit, kit_units, m.member_id AS member_id, m.quantity AS num
  FROM kits, unnest(members) AS u(m)
  UNION ALL
  SELECT kit_id, kit, kit_units, NULL, NULL FROM kits WHERE members IS NULL OR len(members) = 0
), bom AS (
  SELECT e.kit_id, e.kit, e.member_id, i.name AS member, e.num, e.kit_units
  FROM entries e LEFT JOIN erp_items i ON i.item_id = e.member_id
)
"""

_ORDERS = """
, hdr AS (
  SELECT transaction_id, tranid, transaction_type, trandate FROM erp_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_modified DESC) = 1
), ln AS (
  SELECT DISTINCT transaction_id, transaction_line_id, item_id, item_count FROM erp_lines
), olines AS (
  SELECT h.tranid AS so_number, l.transaction_line_id, l.item_id, i.name AS item_name, i.type_name,
         i.isinactive, -l.item_count AS quantity
  FROM ln l JOIN hdr h ON h.transaction_id = l.transaction_id
  JOIN erp_items i ON i.item_id = l.item_id
  WHERE h.transaction_type = 'Sales Order'
    AND h.trandate > TIMESTAMP '2020-08-01 00:00:00' AND h.trandate < TIMESTAMP '2020-12-01 00:00:00'
    AND l.item_count < 0
), inv AS (
  SELECT * FROM olines WHERE type_name = 'Inventory Item'
), classes AS (
  SELECT so_number, transaction_line_id, item_id, item_name,
         CASE WHEN count(*) OVER (PARTITION BY so_number) = 1 THEN 'single' ELSE 'candidate' END AS class
  FROM inv WHERE quantity = 1
), oq AS (
  SELECT so_number, item_id, item_name, sum(quantity) AS quantity FROM inv GROUP BY ALL
), pairs AS (
  SELECT DISTINCT c.so_number, c.item_id, b.kit_id, b.kit, b.num, b.kit_units
  FROM (SELECT DISTINCT so_number, item_id FROM classes WHERE class = 'candidate') c
  JOIN bom b ON b.member_id = c.item_id
), detected AS (
  SELECT so_number, kit_id, kit, coalesce(sum(CASE WHEN num <> 0 THEN 1.0 / num END), 0.0) AS score,
         kit_units,
         CASE WHEN coalesce(sum(CASE WHEN num <> 0 THEN 1.0 / num END), 0.0) = kit_units
              THEN 'YES' ELSE 'NO' END AS match
  FROM pairs GROUP BY so_number, kit_id, kit, kit_units
)
"""

KIT_BOM_SQL = _BOM + "SELECT kit_id, kit, member_id, member, num, kit_units FROM bom"

ORDER_QUANTITIES_SQL = _BOM + _ORDERS + "SELECT so_number, item_id, item_name, quantity FROM oq"

ORDER_LINE_CLASSES_SQL = _BOM + _ORDERS + (
    "SELECT so_number, transaction_line_id, item_id, item_name, class FROM classes")

UNMATCHED_COMPONENT_LINES_SQL = _BOM + _ORDERS + """
SELECT so_number, transaction_line_id, item_id, item_name FROM classes
WHERE class = 'candidate'
  AND item_id NOT IN (SELECT member_id FROM bom WHERE member_id IS NOT NULL)
"""

KIT_DETECTION_SQL = _BOM + _ORDERS + "SELECT so_number, kit_id, kit, score, kit_units, match FROM detected"

KIT_ORDER_COUNT_SQL = _BOM + _ORDERS + (
    "SELECT count(DISTINCT so_number) AS orders FROM detected WHERE match = 'YES'")

KIT_MATCHES_COMPLETE_SQL = _BOM + _ORDERS + """
, valid AS (
  SELECT kit_id, kit, count(DISTINCT member_id) AS n_members FROM bom GROUP BY kit_id, kit
  HAVING bool_and(member_id IS NOT NULL AND member IS NOT NULL AND num IS NOT NULL AND num > 0)
     AND count(DISTINCT member_id) > 0
), need AS (
  SELECT kit_id, member_id, sum(num) AS need FROM bom WHERE kit_id IN (SELECT kit_id FROM valid)
  GROUP BY kit_id, member_id
), per_order AS (
  SELECT q.so_number, n.kit_id, count(*) AS present, min(floor(q.quantity / n.need)) AS kits
  FROM oq q JOIN need n ON n.member_id = q.item_id GROUP BY q.so_number, n.kit_id
)
SELECT p.so_number, p.kit_id, v.kit, CAST(p.kits AS BIGINT) AS kits
FROM per_order p JOIN valid v ON v.kit_id = p.kit_id
WHERE p.present = v.n_members AND p.kits >= 1
"""

LATEST_MATCH_PER_MEMBER_SQL = _BOM + _ORDERS + """
, expanded AS (
  SELECT DISTINCT b.member_id, b.member, d.so_number, d.kit_id, d.kit
  FROM detected d JOIN bom b ON b.kit_id = d.kit_id
  WHERE d.match = 'YES' AND b.member IS NOT NULL
)
SELECT member_id, member, so_number, kit_id, kit FROM expanded
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY so_number DESC, kit ASC, kit_id ASC) = 1
"""

KIT_CATALOG_SQL = _BOM + """
, per_member AS (
  SELECT kit_id, kit, member, sum(num) AS qty FROM bom GROUP BY kit_id, kit, member
)
SELECT kit_id, kit,
       coalesce(list_sort(list(member) FILTER (WHERE member IS NOT NULL)), []) AS members,
       coalesce(map_from_entries(list(struct_pack(k := member, v := qty)) FILTER (WHERE member IS NOT NULL)),
                MAP {}) AS member_qty
FROM per_member GROUP BY kit_id, kit
"""

KIT_CATALOG_WITHOUT_PC_SQL = KIT_CATALOG_SQL.replace(
    "FROM per_member GROUP BY kit_id, kit", "FROM per_member WHERE kit NOT LIKE '%PC%' GROUP BY kit_id, kit")

KITS_CONTAINING_MEMBER_SQL = _BOM + """
SELECT member_id, member, list_sort(list(DISTINCT kit)) AS kits
FROM bom WHERE member IS NOT NULL GROUP BY member_id, member
"""

_ALL_TYPES = """
, kl AS (
  SELECT * FROM olines WHERE type_name IN ('Inventory Item', 'Kit/Package')
), kit_orders AS (
  SELECT * FROM kl WHERE so_number IN (
    SELECT so_number FROM kl WHERE type_name = 'Kit/Package' AND isinactive = 'No')
)
"""

ORDERS_CONTAINING_KITS_SQL = _BOM + _ORDERS + _ALL_TYPES + """
SELECT so_number, transaction_line_id, item_id, item_name, quantity FROM kit_orders
"""

EXPANDED_KIT_LINES_SQL = _BOM + _ORDERS + _ALL_TYPES + """
SELECT o.so_number, o.transaction_line_id, b.kit, b.member, o.quantity * b.num AS member_quantity
FROM kit_orders o JOIN bom b ON b.kit_id = o.item_id
WHERE b.member IS NOT NULL
"""

_SHIPPED = """
WITH hdr AS (
  SELECT transaction_id, entity_id, transaction_type, status, trandate FROM erp_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_modified DESC) = 1
), ln AS (
  SELECT DISTINCT transaction_id, transaction_line_id, item_id, location_id, account_id, item_count
  FROM erp_lines
), shipped AS (
  SELECT l.transaction_id, l.transaction_line_id, i.name AS item_name, CAST(h.trandate AS DATE) AS day,
         loc.list_item_name AS location, -l.item_count AS units, i.type_name, h.entity_id
  FROM ln l JOIN hdr h ON h.transaction_id = l.transaction_id
  JOIN erp_items i ON i.item_id = l.item_id
  LEFT JOIN erp_lists loc ON loc.list_type = 'location' AND loc.list_id = l.location_id
  WHERE h.transaction_type = 'Item Fulfillment' AND h.status = 'Shipped' AND h.entity_id IS NOT NULL
    AND h.trandate > TIMESTAMP '2020-01-01 00:00:00' AND h.trandate < TIMESTAMP '2020-12-01 00:00:00'
    AND l.item_count < 0 AND l.account_id = 123
    AND i.isinactive = 'No' AND i.status_id IS NOT NULL AND i.replaced_for_old_item IS NULL
)
"""

SHIPPED_LINES_SQL = _SHIPPED + """
SELECT transaction_id, transaction_line_id, item_name, day, location, units, type_name, entity_id
FROM shipped
"""

DAILY_ITEM_SALES_SQL = _SHIPPED + """
SELECT item_name, day, sum(units) AS units FROM shipped GROUP BY item_name, day
"""

FIRST_DAILY_ITEM_SALES_SQL = _SHIPPED + """
SELECT item_name, day, sum(units) AS units FROM shipped GROUP BY item_name, day
ORDER BY item_name, day LIMIT 50
"""

KIT_COMPONENT_DEMAND_SQL = _BOM + """
, hdr AS (
  SELECT transaction_id, transaction_type, trandate FROM erp_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_modified DESC) = 1
), sold AS (
  SELECT DISTINCT l.transaction_id, l.transaction_line_id, l.item_id, -l.item_count AS quantity,
         CAST(date_trunc('month', h.trandate) AS DATE) AS month
  FROM erp_lines l JOIN hdr h ON h.transaction_id = l.transaction_id
  WHERE h.transaction_type = 'Sales Order' AND l.item_count < 0
), loose AS (
  SELECT month, item_id, sum(quantity) AS loose_units FROM sold
  WHERE item_id IN (SELECT member_id FROM bom WHERE member IS NOT NULL)
  GROUP BY month, item_id
), in_kits AS (
  SELECT s.month, b.member_id AS item_id, sum(s.quantity * b.num) AS kit_units
  FROM sold s JOIN bom b ON b.kit_id = s.item_id WHERE b.member IS NOT NULL
  GROUP BY s.month, b.member_id
)
SELECT coalesce(a.month, k.month) AS month, coalesce(a.item_id, k.item_id) AS item_id, i.name AS item_name,
       coalesce(a.loose_units, 0.0) AS loose_units, coalesce(k.kit_units, 0.0) AS kit_units
FROM loose a FULL OUTER JOIN in_kits k ON a.month = k.month AND a.item_id = k.item_id
LEFT JOIN erp_items i ON i.item_id = coalesce(a.item_id, k.item_id)
"""

BUILDABLE_KITS_SQL = """
WITH entries AS (
  SELECT item_id AS kit_id, name AS kit, unnest(members) AS m FROM erp_items
  WHERE type_name = 'Kit/Package' AND isinactive = 'No'
), bad AS (
  SELECT kit_id FROM entries WHERE m.quantity IS NULL OR m.quantity <= 0
    OR m.member_id IS NULL OR m.member_id NOT IN (SELECT item_id FROM erp_items)
), needs AS (
  SELECT kit_id, kit, m.member_id AS member_id, sum(m.quantity) AS need FROM entries
  WHERE kit_id NOT IN (SELECT kit_id FROM bad) GROUP BY ALL
), places AS (
  SELECT list_id AS location_id, list_item_name AS location FROM erp_lists
  WHERE list_type = 'location' AND list_item_name NOT LIKE '%In Transit%'
), held AS (
  SELECT item_id, location_id, avg(available_count) AS held FROM erp_item_stock WHERE available_count > 0 GROUP BY ALL
), made AS (
  SELECT n.kit_id, p.location_id, n.kit, p.location, n.member_id,
         CAST(floor(coalesce(h.held, 0) / n.need) AS BIGINT) AS kits, h.held
  FROM needs n CROSS JOIN places p LEFT JOIN held h ON h.item_id = n.member_id AND h.location_id = p.location_id
)
SELECT kit_id, location_id, kit, location, min(kits) AS kits,
       (min({'kits': kits, 'member_id': member_id})).member_id AS limiting_member
FROM made GROUP BY kit_id, location_id, kit, location HAVING count(held) > 0
"""
