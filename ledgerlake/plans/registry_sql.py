"""Reference SQL for the registry pipelines, written for DuckDB over the stored tables."""


def _pad(digits: str) -> str:
    return f"(CASE WHEN length({digits}) < 8 THEN lpad({digits}, 8, '0') ELSE {digits} END)"


def _text_id(col: str) -> str:
    pattern = r"'^([0-9]+)(\.0*)?$'"
    digits = f"(CASE WHEN regexp_full_match(trim({col}), {pattern}) THEN regexp_extract(trim({col}), {pattern}, 1) END)"
    return _pad(digits)


def _double_id(col: str) -> str:
    digits = (f"(CASE WHEN NOT isnan({col}) AND {col} >= 0 AND {col} = floor({col}) "
              f"THEN CAST(CAST({col} AS DECIMAL(38,0)) AS VARCHAR) END)")
    return _pad(digits)


def _long_id(col: str) -> str:
    return _pad(f"(CASE WHEN {col} >= 0 THEN CAST({col} AS VARCHAR) END)")


_PEN_COLS = ("DOCUMENT_NO, EMS_NO, FAC_NAME, FAC_UNIFORMNO, FAC_ADDRESS, PENALTY_DATE, PENALTY_MONEY, "
             "APPEAL_OR_RESCIND, PETITION_RESULTS")
_ADMIN_COLS = ("TRANSGRESS_LAW, OPENINFOR, LAWSUIT_DATE_1, ILLEGAL_MONEY, TRACK_ILLEGAL_MONEY, COUNTY_CODE, "
               "PETITION_AGENCY, GIST_DEFINE, IMPROVE_DEADLINE, INSPECTION_CONDITION, TRANSGRESS_CONTROL_ID, "
               "IS_IMPROVE, INSPECTION_DATETIME_S, PAYMENTSTATE, ISREMINDER, ISADMINCOURT, IsReduceMoney")
_TAX_COLS = "tax_id, business_name, business_address, capital, org_type, established, industry_code"

_BASE = f"""
WITH vp AS (
  SELECT DISTINCT * FROM penalties
  WHERE (APPEAL_OR_RESCIND IS NULL OR NOT regexp_matches(APPEAL_OR_RESCIND, '撤銷|錯誤|另立裁處書'))
    AND (PETITION_RESULTS IS NULL OR NOT regexp_matches(PETITION_RESULTS, '撤銷|錯誤|另立裁處書'))
), vpt AS (
  SELECT *, {_text_id('FAC_UNIFORMNO')} AS tax_id FROM vp
), tf AS (
  SELECT regexp_extract(factory_reg_no, '^(T[0-9]{{7}})', 1) AS factory_reg_no, factory_name,
         {_double_id('owner_tax_no')} AS owner_tax_no, factory_address, industry, reg_status
  FROM factory_registry WHERE regexp_matches(factory_reg_no, '^T[0-9]{{7}}')
), tx AS (
  SELECT {_long_id('tax_no')} AS tax_id, business_name, business_address, capital, org_type,
         established, industry_code
  FROM tax_registry
)
"""

VALID_PENALTIES_SQL = _BASE + f"SELECT {_PEN_COLS}, {_ADMIN_COLS} FROM vp"

TEMPORARY_FACTORIES_SQL = _BASE + (
    "SELECT factory_reg_no, factory_name, owner_tax_no, factory_address, industry, reg_status FROM tf")

PENALISED_TEMPORARY_FACTORIES_SQL = _BASE + f"""
SELECT {_PEN_COLS}, factory_reg_no, factory_name, owner_tax_no, factory_address, industry, reg_status
FROM (SELECT DISTINCT p.*, f.* FROM vpt p JOIN tf f ON f.owner_tax_no = p.tax_id)
"""

PENALISED_WITHOUT_TEMPORARY_FACTORY_SQL = _BASE + f"""
SELECT t.{_TAX_COLS.replace(', ', ', t.')}, {', '.join('p.' + c for c in (_PEN_COLS + ', ' + _ADMIN_COLS).split(', '))}
FROM tx t JOIN vpt p ON p.tax_id = t.tax_id
WHERE p.FAC_NAME IS NOT NULL
  AND t.tax_id NOT IN (SELECT owner_tax_no FROM tf WHERE factory_name IS NOT NULL AND owner_tax_no IS NOT NULL)
"""

PENALISED_WITHOUT_ANY_FACTORY_SQL = _BASE + f"""
SELECT t.{_TAX_COLS.replace(', ', ', t.')}, {', '.join('p.' + c for c in (_PEN_COLS + ', ' + _ADMIN_COLS).split(', '))}
FROM tx t JOIN vpt p ON p.tax_id = t.tax_id
WHERE p.FAC_NAME IS NOT NULL
  AND t.tax_id NOT IN (SELECT {_double_id('owner_tax_no')} FROM factory_registry
                       WHERE factory_name IS NOT NULL AND {_double_id('owner_tax_no')} IS NOT NULL)
"""

TAXED_TEMPORARY_FACTORIES_SQL = _BASE + f"""
SELECT t.{_TAX_COLS.replace(', ', ', t.')}, {', '.join('p.' + c for c in (_PEN_COLS + ', ' + _ADMIN_COLS).split(', '))},
       f.factory_reg_no, f.factory_name, f.factory_address, f.industry, f.reg_status
FROM tx t JOIN vpt p ON p.tax_id = t.tax_id
JOIN tf f ON f.owner_tax_no = t.tax_id AND f.factory_name IS NOT NULL
"""

TAX_ID_NORMALIZATION_SQL = _BASE + f"""
SELECT raw, {_text_id('raw')} AS tax_id FROM (SELECT DISTINCT FAC_UNIFORMNO AS raw FROM penalties)
"""

REGISTRY_LINKAGE_SUMMARY_SQL = _BASE + f"""
, ids AS (
  SELECT tax_id, 1 AS t, 0 AS p, 0 AS f, 0 AS o FROM tx
  UNION ALL SELECT tax_id, 0, 1, 0, 0 FROM vpt
  UNION ALL SELECT {_double_id('owner_tax_no')}, 0, 0,
         CASE WHEN regexp_matches(factory_reg_no, '^T[0-9]{{7}}') THEN 1 ELSE 0 END,
         CASE WHEN regexp_matches(factory_reg_no, '^T[0-9]{{7}}') THEN 0 ELSE 1 END
  FROM factory_registry
)
SELECT tax_id, sum(t) > 0 AS in_tax, CAST(sum(p) AS BIGINT) AS penalties,
       CAST(sum(f) AS BIGINT) AS temporary, CAST(sum(o) AS BIGINT) AS other_factories
FROM ids WHERE tax_id IS NOT NULL GROUP BY tax_id
"""

REPEAT_OFFENDERS_SQL = _BASE + """
, per_firm AS (
  SELECT tax_id, count(*) AS penalties, sum(PENALTY_MONEY) AS total_money,
         min(PENALTY_DATE) AS first_date, max(PENALTY_DATE) AS last_date
  FROM vpt WHERE tax_id IS NOT NULL GROUP BY tax_id HAVING count(*) >= 2
), temp AS (
  SELECT owner_tax_no AS tax_id, count(*) AS n FROM tf WHERE owner_tax_no IS NOT NULL GROUP BY owner_tax_no
)
SELECT p.tax_id, p.penalties, p.total_money, p.first_date, p.last_date,
       CAST(coalesce(t.n, 0) AS BIGINT) AS temporary_factories
FROM per_firm p LEFT JOIN temp t ON t.tax_id = p.tax_id
"""

