"""Statistics that SQL can state (DuckDB dialect): effect sizes and standardised differences.

Tail probabilities are not available in SQL, so tests with p-values have no
statement here.
"""

from __future__ import annotations

from dwellstat.operators.pipeline_sql import FEATURE_ROWS_CTE

ANOVA_EFFECT_SIZES_SQL = FEATURE_ROWS_CTE + """,
y AS (SELECT * FROM features WHERE CURRENT_ENERGY_EFFICIENCY IS NOT NULL),
top5 AS (SELECT PROPERTY_TYPE FROM y WHERE PROPERTY_TYPE IS NOT NULL GROUP BY 1
         ORDER BY count(*) DESC, PROPERTY_TYPE LIMIT 5),
f AS (SELECT 'POLICY_PERIOD' AS factor, POLICY_PERIOD AS lvl, CURRENT_ENERGY_EFFICIENCY AS v FROM y WHERE POLICY_PERIOD IS NOT NULL
      UNION ALL SELECT 'TENURE_STD', TENURE_STD, CURRENT_ENERGY_EFFICIENCY FROM y WHERE TENURE_STD IS NOT NULL
      UNION ALL SELECT 'AGE_BAND_STD', AGE_BAND_STD, CURRENT_ENERGY_EFFICIENCY FROM y WHERE AGE_BAND_STD IS NOT NULL
      UNION ALL SELECT 'PROPERTY_TYPE', PROPERTY_TYPE, CURRENT_ENERGY_EFFICIENCY FROM y
                WHERE PROPERTY_TYPE IN (SELECT PROPERTY_TYPE FROM top5)),
g AS (SELECT factor, lvl, count(*) AS n, avg(v) AS m, var_pop(v) * count(*) AS ss FROM f GROUP BY 1, 2),
t AS (SELECT factor, sum(n) AS n_all, count(*) AS k, sum(n * m) / sum(n) AS gm, sum(ss) AS ssw FROM g GROUP BY 1),
b AS (SELECT g.factor, sum(g.n * (g.m - t.gm) * (g.m - t.gm)) AS ssb FROM g JOIN t USING (factor) GROUP BY 1)
SELECT factor, ssb / (ssb + ssw) AS eta_sq,
       (ssb - (k - 1) * ssw / (n_all - k)) / (ssb + ssw + ssw / (n_all - k)) AS omega_sq
FROM b JOIN t USING (factor)"""

COHENS_D_SQL = FEATURE_ROWS_CTE + """,
m AS (SELECT count(*) FILTER (WHERE MAIN_FUEL_STD = 'gas') AS na,
             avg(CURRENT_ENERGY_EFFICIENCY) FILTER (WHERE MAIN_FUEL_STD = 'gas') AS ma,
             var_samp(CURRENT_ENERGY_EFFICIENCY) FILTER (WHERE MAIN_FUEL_STD = 'gas') AS va,
             count(*) FILTER (WHERE MAIN_FUEL_STD = 'other') AS nb,
             avg(CURRENT_ENERGY_EFFICIENCY) FILTER (WHERE MAIN_FUEL_STD = 'other') AS mb,
             var_samp(CURRENT_ENERGY_EFFICIENCY) FILTER (WHERE MAIN_FUEL_STD = 'other') AS vb
      FROM features WHERE CURRENT_ENERGY_EFFICIENCY IS NOT NULL)
SELECT CASE WHEN na >= 2 AND nb >= 2 THEN (ma - mb) / sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)) END AS d
FROM m"""

_MODEL_ROWS = """,
mr AS (SELECT * FROM features WHERE PROPERTY_TYPE IS NOT NULL AND AGE_BAND_STD IS NOT NULL
       AND TENURE_STD IS NOT NULL AND MAIN_FUEL_STD IS NOT NULL AND LOG_FLOOR_AREA IS NOT NULL
       AND CURRENT_ENERGY_EFFICIENCY IS NOT NULL AND BELOW_C IS NOT NULL)"""

STRATIFIED_SPLIT_SQL = FEATURE_ROWS_CTE + _MODEL_ROWS + """,
c AS (SELECT BELOW_C, count(*) AS s FROM mr GROUP BY 1),
t AS (SELECT sum(s) AS n, CAST(ceil(0.2 * sum(s) - 1e-9) AS BIGINT) AS q FROM c),
b AS (SELECT BELOW_C, s, (q * s) // n AS base, (q * s) % n AS rem, q FROM c, t),
r AS (SELECT *, q - sum(base) OVER () AS left_over,
             row_number() OVER (ORDER BY rem DESC, BELOW_C) AS rk FROM b),
k AS (SELECT BELOW_C, s, base + CASE WHEN rk <= left_over THEN 1 ELSE 0 END AS n_test FROM r)
SELECT 'test' AS split, BELOW_C, CAST(n_test AS BIGINT) AS n FROM k
UNION ALL SELECT 'train', BELOW_C, CAST(s - n_test AS BIGINT) FROM k"""

_SLOT_SOURCES = ["PROPERTY_TYPE", "AGE_BAND_STD", "TENURE_STD", "MAIN_FUEL_STD"]

ENCODE_FEATURES_SQL = FEATURE_ROWS_CTE + _MODEL_ROWS + """,
lv AS (""" + " UNION ALL ".join(
    f"SELECT DISTINCT {i} AS o, '{c}' AS source, {c} AS level FROM mr" for i, c in enumerate(_SLOT_SOURCES)) + """),
slots AS (SELECT CAST(row_number() OVER (ORDER BY o, level) - 1 AS INTEGER) AS slot, source, level,
                 CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS sd FROM lv)
SELECT * FROM slots
UNION ALL SELECT CAST((SELECT count(*) FROM slots) AS INTEGER), 'LOG_FLOOR_AREA', NULL,
                 (SELECT avg(LOG_FLOOR_AREA) FROM mr), (SELECT stddev_pop(LOG_FLOOR_AREA) FROM mr)"""

_PERIODS = ["Pre-GreenDeal", "GreenDeal-ECO1", "ECO2", "MEES", "Post-Strategy"]

STANDARDISE_AUTHORITY_PROFILES_SQL = FEATURE_ROWS_CTE + """,
p AS (SELECT LOCAL_AUTHORITY_LABEL, """ + ", ".join(
    f"avg(CURRENT_ENERGY_EFFICIENCY) FILTER (WHERE POLICY_PERIOD = '{p}') AS v_{i + 1}"
    for i, p in enumerate(_PERIODS)) + """
      FROM features WHERE LOCAL_AUTHORITY_LABEL IS NOT NULL GROUP BY 1),
w AS (SELECT * FROM p WHERE """ + " AND ".join(f"v_{i + 1} IS NOT NULL" for i in range(5)) + """),
st AS (SELECT """ + ", ".join(f"avg(v_{i + 1}) AS m{i + 1}, stddev_pop(v_{i + 1}) AS s{i + 1}"
                              for i in range(5)) + """ FROM w)
SELECT LOCAL_AUTHORITY_LABEL, """ + ", ".join(
    f"CASE WHEN s{i + 1} = 0 THEN 0.0 ELSE (v_{i + 1} - m{i + 1}) / s{i + 1} END AS z_{i + 1}"
    for i in range(5)) + """
FROM w, st ORDER BY 1"""
