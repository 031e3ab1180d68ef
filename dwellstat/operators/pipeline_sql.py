"""The core, clean and feature tables stated in plain SQL (DuckDB dialect).

These statements are an independent description of the stages, used by the
tests to check the Spark plans. Each constant is a `WITH` prefix that defines
the relations `selected`, `core`, `clean` and `features` over the tables
`certificates`, `archive_files` and `authorities`; append a `SELECT`.
"""

from __future__ import annotations

from dwellstat import preset


def _case_map(column: str, mapping: dict, default: str | None) -> str:
    arms = " ".join(f"WHEN {column} = '{k}' THEN '{v}'" for k, v in mapping.items())
    tail = f" ELSE '{default}'" if default is not None else ""
    return f"CASE {arms}{tail} END"


def _periods(column: str) -> str:
    arms = " ".join(f"WHEN {column} BETWEEN {lo} AND {hi} THEN '{label}'"
                    for label, lo, hi in preset.POLICY_PERIODS)
    return f"CASE {arms} END"


_CORE_COLS = ", ".join(f"CAST({c} AS {'DOUBLE' if t == 'double' else 'VARCHAR'}) AS {c}"
                       for c, t in preset.CORE_COLUMNS)
_CLEAN_SRC = ", ".join(c for c in preset.CLEAN_SOURCE_COLUMNS if c != "LODGEMENT_DATE")
_ISO = ("CASE WHEN regexp_full_match(LODGEMENT_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(try_strptime(LODGEMENT_DATE, '%Y-%m-%d') AS DATE) END")

CORE_ROWS_CTE = f"""
WITH selected AS (
  SELECT file_name FROM archive_files
  WHERE starts_with(file_name, 'domestic-') AND ends_with(file_name, '.zip')
    AND split_part(file_name, '-', 2) IN
        (SELECT la_code FROM authorities WHERE region = '{preset.STUDY_REGION}')
),
core AS (
  SELECT {_CORE_COLS} FROM certificates
  WHERE SOURCE_ARCHIVE IN (SELECT file_name FROM selected)
)"""

CLEAN_ROWS_CTE = CORE_ROWS_CTE + f""",
study AS (
  SELECT la_label FROM authorities
  WHERE region = '{preset.STUDY_REGION}' AND valid_to_year IS NULL
),
dated AS (
  SELECT *, {_ISO} AS __d FROM core
  WHERE LOCAL_AUTHORITY_LABEL IN (SELECT la_label FROM study)
),
clean0 AS (
  SELECT LMK_KEY, POSTCODE, LOCAL_AUTHORITY, LOCAL_AUTHORITY_LABEL,
         CAST(__d AS TIMESTAMP) AS LODGEMENT_DATE,
         CURRENT_ENERGY_RATING, CURRENT_ENERGY_EFFICIENCY, POTENTIAL_ENERGY_RATING,
         POTENTIAL_ENERGY_EFFICIENCY, ENERGY_CONSUMPTION_CURRENT, CO2_EMISSIONS_CURRENT,
         TOTAL_FLOOR_AREA, PROPERTY_TYPE, BUILT_FORM, CONSTRUCTION_AGE_BAND, MAIN_FUEL,
         MAINS_GAS_FLAG, TENURE, TRANSACTION_TYPE, NUMBER_HABITABLE_ROOMS, NUMBER_HEATED_ROOMS,
         FLOOR_HEIGHT, MECHANICAL_VENTILATION, MAIN_HEATING_CONTROLS,
         CAST(year(__d) AS INTEGER) AS YEAR,
         COALESCE({_case_map('MAIN_FUEL', preset.FUEL_MAP, None)}, '{preset.FUEL_DEFAULT}') AS MAIN_FUEL_STD,
         COALESCE({_case_map('TENURE', preset.TENURE_MAP, None)}, '{preset.TENURE_DEFAULT}') AS TENURE_STD,
         COALESCE(replace(replace(regexp_replace(CONSTRUCTION_AGE_BAND, '^\\s+|\\s+$', '', 'g'),
             '{preset.AGE_BAND_REWRITES[0][0]}', '{preset.AGE_BAND_REWRITES[0][1]}'),
             '{preset.AGE_BAND_REWRITES[1][0]}', '{preset.AGE_BAND_REWRITES[1][1]}'), 'Unknown') AS AGE_BAND_STD,
         POTENTIAL_ENERGY_EFFICIENCY - CURRENT_ENERGY_EFFICIENCY AS EFFICIENCY_GAP,
         CAST(CASE CURRENT_ENERGY_RATING WHEN 'A' THEN 7 WHEN 'B' THEN 6 WHEN 'C' THEN 5
              WHEN 'D' THEN 4 WHEN 'E' THEN 3 WHEN 'F' THEN 2 WHEN 'G' THEN 1 END AS INTEGER) AS EPC_BAND_SCORE,
         COALESCE(MAINS_GAS_FLAG = 'Y', false) AS HAS_MAINS_GAS,
         CURRENT_ENERGY_EFFICIENCY < {preset.BELOW_C_THRESHOLD} AS BELOW_C
  FROM dated
),
clean AS (
  SELECT * EXCLUDE (BELOW_C), MAIN_FUEL_STD = 'electricity' AS IS_ELECTRIC_HEAT, BELOW_C
  FROM clean0
  WHERE EFFICIENCY_GAP >= 0 AND TOTAL_FLOOR_AREA BETWEEN 20 AND 1000
    AND CO2_EMISSIONS_CURRENT BETWEEN 0 AND 30
)"""

FEATURE_ROWS_CTE = CLEAN_ROWS_CTE + f""",
medians AS (
  SELECT median(NUMBER_HABITABLE_ROOMS) AS m_hab, median(NUMBER_HEATED_ROOMS) AS m_heat FROM clean
),
imputed AS (
  SELECT LMK_KEY, POSTCODE, LOCAL_AUTHORITY, LOCAL_AUTHORITY_LABEL, LODGEMENT_DATE,
         CURRENT_ENERGY_RATING, CURRENT_ENERGY_EFFICIENCY, POTENTIAL_ENERGY_RATING,
         POTENTIAL_ENERGY_EFFICIENCY, ENERGY_CONSUMPTION_CURRENT, CO2_EMISSIONS_CURRENT,
         TOTAL_FLOOR_AREA, PROPERTY_TYPE,
         COALESCE(BUILT_FORM, 'Unknown') AS BUILT_FORM,
         COALESCE(CONSTRUCTION_AGE_BAND, 'Unknown') AS CONSTRUCTION_AGE_BAND,
         COALESCE(MAIN_FUEL, 'Unknown') AS MAIN_FUEL,
         COALESCE(MAINS_GAS_FLAG, 'Unknown') AS MAINS_GAS_FLAG,
         COALESCE(TENURE, 'Unknown') AS TENURE,
         TRANSACTION_TYPE,
         COALESCE(NUMBER_HABITABLE_ROOMS, m_hab) AS NUMBER_HABITABLE_ROOMS,
         COALESCE(NUMBER_HEATED_ROOMS, m_heat) AS NUMBER_HEATED_ROOMS,
         COALESCE(MECHANICAL_VENTILATION, 'Unknown') AS MECHANICAL_VENTILATION,
         YEAR, MAIN_FUEL_STD, TENURE_STD, AGE_BAND_STD, EFFICIENCY_GAP, EPC_BAND_SCORE,
         HAS_MAINS_GAS, IS_ELECTRIC_HEAT, BELOW_C,
         CAST(NUMBER_HABITABLE_ROOMS IS NULL AS INTEGER) AS NUMBER_HABITABLE_ROOMS_MISSING,
         CAST(NUMBER_HEATED_ROOMS IS NULL AS INTEGER) AS NUMBER_HEATED_ROOMS_MISSING,
         CAST(MAINS_GAS_FLAG IS NULL AS INTEGER) AS MAINS_GAS_FLAG_MISSING,
         CAST(MECHANICAL_VENTILATION IS NULL AS INTEGER) AS MECHANICAL_VENTILATION_MISSING,
         CAST(TENURE IS NULL AS INTEGER) AS TENURE_MISSING,
         ln(TOTAL_FLOOR_AREA) AS LOG_FLOOR_AREA,
         {_periods('YEAR')} AS POLICY_PERIOD
  FROM clean, medians
  WHERE CURRENT_ENERGY_EFFICIENCY BETWEEN 1 AND 100 AND POTENTIAL_ENERGY_EFFICIENCY BETWEEN 1 AND 100
),
shares AS (
  SELECT LOCAL_AUTHORITY, YEAR,
         avg(CAST(COALESCE(lower(regexp_replace(TRANSACTION_TYPE, '^\\s+|\\s+$', '', 'g')) = 'new dwelling', false)
             AS DOUBLE)) AS NEW_BUILD_SHARE
  FROM imputed WHERE LOCAL_AUTHORITY IS NOT NULL AND YEAR IS NOT NULL
  GROUP BY LOCAL_AUTHORITY, YEAR
),
features AS (
  SELECT i.*, s.NEW_BUILD_SHARE FROM imputed i
  LEFT JOIN shares s ON i.LOCAL_AUTHORITY = s.LOCAL_AUTHORITY AND i.YEAR = s.YEAR
)"""

CORE_ROWS_SQL = CORE_ROWS_CTE + "\nSELECT * FROM core"
CLEAN_ROWS_SQL = CLEAN_ROWS_CTE + "\nSELECT * FROM clean"
FEATURE_ROWS_SQL = FEATURE_ROWS_CTE + "\nSELECT * FROM features"
SELECTED_ARCHIVES_SQL = f"""
SELECT a.file_name, split_part(a.file_name, '-', 2) AS la_code, CAST(NULL AS INTEGER) AS year,
       CAST(a.size_bytes AS BIGINT) AS size_bytes, a.published_at
FROM archive_files a
WHERE starts_with(a.file_name, 'domestic-') AND ends_with(a.file_name, '.zip')
  AND split_part(a.file_name, '-', 2) IN
      (SELECT la_code FROM authorities WHERE region = '{preset.STUDY_REGION}')
"""
