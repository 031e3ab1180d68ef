"""Batch statements (DuckDB dialect) of what the streaming and registry jobs return.

A stream consumed to the end must equal the batch result over the same
rows, so the tests compare the two.
"""

from __future__ import annotations

from dwellstat import preset
from dwellstat.operators.pipeline_sql import CLEAN_ROWS_CTE, FEATURE_ROWS_CTE

_PERIODS = " ".join(f"WHEN YEAR BETWEEN {lo} AND {hi} THEN '{p}'" for p, lo, hi in preset.POLICY_PERIODS)
_ISO_OK = ("COALESCE(regexp_full_match(LODGEMENT_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
           "AND try_strptime(LODGEMENT_DATE, '%Y-%m-%d') IS NOT NULL, false)")

STREAM_PERIOD_SUMMARY_SQL = CLEAN_ROWS_CTE + f""",
s AS (SELECT *, CASE {_PERIODS} END AS POLICY_PERIOD FROM clean
      WHERE CURRENT_ENERGY_EFFICIENCY BETWEEN 1 AND 100 AND POTENTIAL_ENERGY_EFFICIENCY BETWEEN 1 AND 100)
SELECT POLICY_PERIOD, CAST(count(*) AS BIGINT) AS n_cert, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc,
       avg(CO2_EMISSIONS_CURRENT) AS mean_co2, avg(CAST(BELOW_C AS DOUBLE)) AS below_c_share
FROM s WHERE POLICY_PERIOD IS NOT NULL GROUP BY 1"""

STREAM_MONTHLY_LODGEMENTS_SQL = """
SELECT LOCAL_AUTHORITY, date_trunc('month', LODGEMENT_DATETIME AT TIME ZONE 'UTC') AS month_start,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT LMK_KEY) AS BIGINT) AS n_certificates,
       avg(CASE WHEN CURRENT_ENERGY_EFFICIENCY BETWEEN 1 AND 100 THEN CURRENT_ENERGY_EFFICIENCY END) AS mean_epc
FROM certificates WHERE LODGEMENT_DATETIME IS NOT NULL AND LOCAL_AUTHORITY IS NOT NULL
GROUP BY 1, 2"""

STREAM_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT LMK_KEY, SOURCE_ARCHIVE, LODGEMENT_DATE, list_filter([
    CASE WHEN NOT {_ISO_OK} THEN 'bad_date' END,
    CASE WHEN NOT COALESCE(CURRENT_ENERGY_EFFICIENCY BETWEEN 1 AND 100, false) THEN 'bad_current' END,
    CASE WHEN NOT COALESCE(POTENTIAL_ENERGY_EFFICIENCY BETWEEN 1 AND 100, false) THEN 'bad_potential' END,
    CASE WHEN COALESCE(POTENTIAL_ENERGY_EFFICIENCY < CURRENT_ENERGY_EFFICIENCY, false) THEN 'bad_gap' END,
    CASE WHEN NOT COALESCE(TOTAL_FLOOR_AREA BETWEEN 20 AND 1000, false) THEN 'bad_area' END,
    CASE WHEN NOT COALESCE(CO2_EMISSIONS_CURRENT BETWEEN 0 AND 30, false) THEN 'bad_co2' END,
    CASE WHEN NOT COALESCE(CURRENT_ENERGY_RATING IN ('A','B','C','D','E','F','G'), false) THEN 'bad_rating' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM certificates)
SELECT * FROM r WHERE len(reasons) > 0"""

_PARSED = """
WITH p AS (
  SELECT line_no, line FROM registry_lines
  WHERE length(regexp_replace(line, '\\s', '', 'g')) > 0 AND json_valid(line)
    AND starts_with(ltrim(line), '{')
),
r AS (
  SELECT line_no, CAST(CAST(line->>'timestamp_utc' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS timestamp_utc,
         line->>'kind' AS kind, line->>'path' AS path, line->>'sha256' AS sha256
  FROM p
)"""

REGISTRY_LATEST_PER_PATH_SQL = _PARSED + """,
o AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY timestamp_utc DESC NULLS LAST, line_no DESC) AS rn,
             count(*) OVER (PARTITION BY path) AS n,
             count(DISTINCT sha256) OVER (PARTITION BY path) AS h
      FROM r WHERE path IS NOT NULL)
SELECT path, line_no, timestamp_utc, kind, sha256, CAST(n AS BIGINT) AS n_registrations, h > 1 AS hash_changed
FROM o WHERE rn = 1 ORDER BY path"""

MERGE_EXTRACTS_INCREMENTAL_SQL = """
WITH selected AS (
  SELECT file_name FROM archive_files
  WHERE starts_with(file_name, 'domestic-') AND ends_with(file_name, '.zip')
    AND split_part(file_name, '-', 2) IN
        (SELECT la_code FROM authorities WHERE region = '""" + preset.STUDY_REGION + """')
)
SELECT """ + ", ".join(f"CAST({c} AS {'DOUBLE' if t == 'double' else 'VARCHAR'}) AS {c}" for c, t in preset.CORE_COLUMNS) + """,
       SOURCE_ARCHIVE
FROM certificates WHERE SOURCE_ARCHIVE IN (SELECT file_name FROM selected)"""

RUN_ALL_STAGES_SQL = FEATURE_ROWS_CTE + """
SELECT 'ingest' AS stage, CAST((SELECT count(*) FROM core) AS BIGINT) AS rows_in,
       CAST((SELECT count(*) FROM core) AS BIGINT) AS rows_out
UNION ALL SELECT 'clean', (SELECT count(*) FROM core), (SELECT count(*) FROM clean)
UNION ALL SELECT 'features', (SELECT count(*) FROM clean), (SELECT count(*) FROM features)
UNION ALL SELECT 'period_summary', (SELECT count(*) FROM features WHERE POLICY_PERIOD IS NOT NULL),
                 (SELECT count(DISTINCT POLICY_PERIOD) FROM features)"""
