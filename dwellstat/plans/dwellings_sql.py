"""The dwelling jobs stated in plain SQL (DuckDB dialect), for the tests.

Each constant reads `certificates`, `archive_files` and `authorities` and returns what the job of the same name
in `dwellstat.plans.dwellings` returns.
"""

from __future__ import annotations

from dwellstat.operators.pipeline_sql import CLEAN_ROWS_CTE

WITH_DWELLING = CLEAN_ROWS_CTE.replace(
    "MECHANICAL_VENTILATION, MAIN_HEATING_CONTROLS,\n         CAST(year(__d)",
    "MECHANICAL_VENTILATION, MAIN_HEATING_CONTROLS, BUILDING_REFERENCE_NUMBER,\n         CAST(year(__d)").replace(
    "SELECT * EXCLUDE (BELOW_C), MAIN_FUEL_STD = 'electricity' AS IS_ELECTRIC_HEAT, BELOW_C",
    "SELECT * EXCLUDE (BELOW_C, BUILDING_REFERENCE_NUMBER), MAIN_FUEL_STD = 'electricity' AS IS_ELECTRIC_HEAT, BELOW_C, BUILDING_REFERENCE_NUMBER")

CLEAN_ROWS_WITH_DWELLING_SQL = WITH_DWELLING + "\nSELECT * FROM clean"

_STANDING = WITH_DWELLING + """,
usable AS (SELECT * FROM clean WHERE BUILDING_REFERENCE_NUMBER IS NOT NULL AND LODGEMENT_DATE IS NOT NULL
             AND CURRENT_ENERGY_EFFICIENCY BETWEEN 1 AND 100),
standing AS (SELECT u.*, CAST(y.y AS INTEGER) AS standing_year FROM usable u JOIN range(2008, 2026) y(y) ON u.YEAR <= y.y
             QUALIFY row_number() OVER (PARTITION BY y.y, BUILDING_REFERENCE_NUMBER ORDER BY LODGEMENT_DATE DESC, LMK_KEY DESC,
                                        CURRENT_ENERGY_EFFICIENCY DESC, LOCAL_AUTHORITY_LABEL DESC) = 1)"""

DWELLING_STOCK_BY_YEAR_SQL = _STANDING + """
SELECT LOCAL_AUTHORITY_LABEL, standing_year AS YEAR, count(*) AS n_dwellings, count(*) FILTER (WHERE YEAR = standing_year) AS n_lodged,
       avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc, avg(CAST(CURRENT_ENERGY_EFFICIENCY < 69 AS INTEGER)) AS below_c_share
FROM standing GROUP BY ALL"""

RETROFIT_POTENTIAL_SQL = _STANDING + """,
named AS (SELECT LOCAL_AUTHORITY_LABEL AS a, COALESCE(PROPERTY_TYPE, '(none)') AS p, AGE_BAND_STD AS b, CURRENT_ENERGY_EFFICIENCY AS now,
                 POTENTIAL_ENERGY_EFFICIENCY AS later, EFFICIENCY_GAP AS gap FROM standing WHERE standing_year = 2025)
SELECT CASE grouping(a) WHEN 1 THEN '(all)' ELSE a END AS LOCAL_AUTHORITY_LABEL, CASE grouping(p) WHEN 1 THEN '(all)' ELSE p END AS PROPERTY_TYPE,
       CASE grouping(b) WHEN 1 THEN '(all)' ELSE b END AS AGE_BAND_STD, count(*) AS n_dwellings, count(*) FILTER (WHERE now < 69) AS n_below_c,
       count(*) FILTER (WHERE now < 69 AND later >= 69) AS n_can_reach_c, avg(gap) AS mean_gap
FROM named GROUP BY CUBE (a, p, b) HAVING count(*) > 0"""

TIME_TO_BAND_C_SQL = WITH_DWELLING + """,
usable AS (SELECT BUILDING_REFERENCE_NUMBER AS b, CAST(LODGEMENT_DATE AS DATE) AS d, CURRENT_ENERGY_EFFICIENCY AS e, TENURE_STD AS t FROM clean
           WHERE BUILDING_REFERENCE_NUMBER IS NOT NULL AND LODGEMENT_DATE IS NOT NULL AND CURRENT_ENERGY_EFFICIENCY BETWEEN 1 AND 100),
entries AS (SELECT b, min(d) AS entry FROM usable WHERE e < 69 GROUP BY b),
spells AS (SELECT b, entry, (SELECT min(t) FROM usable u WHERE u.b = n.b AND u.d = entry AND e < 69) AS t,
                  (SELECT min(d) FROM usable u WHERE u.b = n.b AND u.d > entry AND e >= 69) AS up, (SELECT max(d) FROM usable u WHERE u.b = n.b) AS last
           FROM entries n),
lengths AS (SELECT t, CAST(COALESCE(up, last) - entry AS INTEGER) AS days, up IS NOT NULL AS up FROM spells
            UNION ALL SELECT '(all)', CAST(COALESCE(up, last) - entry AS INTEGER), up IS NOT NULL FROM spells),
steps AS (SELECT t, days, count(*) AS n_upgraded FROM lengths WHERE up GROUP BY ALL),
risks AS (SELECT s.t, s.days, count(*) AS n_at_risk, any_value(n_upgraded) AS n_upgraded FROM steps s JOIN lengths l ON l.t = s.t AND l.days >= s.days GROUP BY ALL)
SELECT r.t AS TENURE_STD, r.days, any_value(r.n_at_risk) AS n_at_risk, any_value(r.n_upgraded) AS n_upgraded,
       product(1 - q.n_upgraded / q.n_at_risk) AS below_share
FROM risks r JOIN risks q ON q.t = r.t AND q.days <= r.days GROUP BY r.t, r.days"""

CERTIFICATE_CORRECTIONS_SQL = """
WITH versions AS (SELECT c.*, a.published_at AS __p FROM certificates c LEFT JOIN archive_files a ON a.file_name = c.SOURCE_ARCHIVE
                  QUALIFY row_number() OVER (PARTITION BY LMK_KEY, SOURCE_ARCHIVE) = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY LMK_KEY ORDER BY __p ASC NULLS FIRST, SOURCE_ARCHIVE) AS __n FROM versions),
texts AS (SELECT LMK_KEY, SOURCE_ARCHIVE, __n, CURRENT_ENERGY_EFFICIENCY AS __e,
                 COLUMNS(lambda c: c NOT IN ('LMK_KEY', 'SOURCE_ARCHIVE', '__p', '__n'))::VARCHAR FROM numbered),
fields AS (FROM texts UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(* EXCLUDE (LMK_KEY, SOURCE_ARCHIVE, __n, __e))))),
places AS (SELECT column_name AS field, column_index AS place FROM duckdb_columns() WHERE table_name = 'certificates')
SELECT o.LMK_KEY, o.SOURCE_ARCHIVE AS from_archive, w.SOURCE_ARCHIVE AS to_archive, list(field ORDER BY place) AS changed_columns,
       any_value(o.__e) AS old_efficiency, any_value(w.__e) AS new_efficiency
FROM fields o JOIN fields w USING (LMK_KEY, field) JOIN places USING (field)
WHERE w.__n = o.__n + 1 AND o.v IS DISTINCT FROM w.v GROUP BY ALL"""
