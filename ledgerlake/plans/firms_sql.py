"""Reference SQL for firms matched by similar names, written for DuckDB: compares all names with each other."""

PENALISED_FIRM_NAME_MATCHES_SQL = """
WITH unknown AS (
  SELECT DISTINCT FAC_NAME, trim(FAC_ADDRESS) AS address FROM penalties
  WHERE FAC_NAME IS NOT NULL AND NOT coalesce(regexp_matches(trim(FAC_UNIFORMNO), '^[0-9]+(\\.0*)?$'), false)
    AND NOT coalesce(regexp_matches(APPEAL_OR_RESCIND, '撤銷|錯誤|另立裁處書'), false)
    AND NOT coalesce(regexp_matches(PETITION_RESULTS, '撤銷|錯誤|另立裁處書'), false)
), plain AS (
  SELECT DISTINCT FAC_NAME AS name, lower(regexp_replace(FAC_NAME, '[\\s\\x{3000}]', '', 'g')) AS text, 0 AS side FROM unknown
  UNION ALL
  SELECT DISTINCT business_name, lower(regexp_replace(business_name, '[\\s\\x{3000}]', '', 'g')), 1 FROM tax_registry
), names AS (
  SELECT name, side, list_distinct(list_transform(range(1, length(text)), lambda i: substr(text, i, 2))) AS pairs
  FROM plain WHERE length(text) > 1
), alike AS (
  SELECT a.name AS fac_name, b.name AS business_name, len(list_intersect(a.pairs, b.pairs)) AS common,
         len(a.pairs) + len(b.pairs) - len(list_intersect(a.pairs, b.pairs)) AS every
  FROM names a JOIN names b ON a.side = 0 AND b.side = 1
)
SELECT fac_name, lpad(tax_no::VARCHAR, greatest(8, length(tax_no::VARCHAR))::INTEGER, '0') AS tax_id, t.business_name, common / every AS similarity,
       EXISTS (SELECT 1 FROM unknown u WHERE u.FAC_NAME = fac_name AND u.address = trim(t.business_address)) AS same_address
FROM alike JOIN tax_registry t USING (business_name) WHERE 100 * common >= 75 * every
"""
