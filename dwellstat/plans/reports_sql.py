"""The report and audit jobs stated in plain SQL (DuckDB dialect), for the tests.

Each constant reads the tables `certificates`, `archive_files`, `authorities`
and `registry_lines` and returns what the job of the same name in
`dwellstat.plans.reports` returns.
"""

from __future__ import annotations

from dwellstat import preset
from dwellstat.operators.pipeline import FEATURE_COLUMNS
from dwellstat.operators.pipeline_sql import (CLEAN_ROWS_CTE, CORE_ROWS_CTE, FEATURE_ROWS_CTE,
                                              SELECTED_ARCHIVES_SQL)

F_ = FEATURE_ROWS_CTE


def _levels(name: str, levels) -> str:
    rows = ", ".join(f"('{v}', {i + 1})" for i, v in enumerate(levels))
    return f"(SELECT * FROM (VALUES {rows}) t({name}, {name}__rank))"


_PERIODS = _levels("POLICY_PERIOD", preset.POLICY_ORDER)
_RATINGS = _levels("rating", preset.RATING_LETTERS)
_PERIOD_RANK = ("CASE POLICY_PERIOD " + " ".join(
    f"WHEN '{p}' THEN {i + 1}" for i, p in enumerate(preset.POLICY_ORDER)) + " END")


def _fine_age(c: str) -> str:
    arms = [f"WHEN contains({c}, 'before 1900') OR contains(lower({c}), 'pre') THEN 'Pre-1900'"]
    arms += [f"WHEN contains({c}, '{b}') THEN '{b}'" for b in preset.FINE_AGE_BANDS[1:-1]]
    arms += [f"WHEN contains({c}, '2012') THEN '2012-2021'"]
    return "COALESCE(CASE " + " ".join(arms) + " ELSE 'Unknown' END, 'Unknown')"


def _range_case(c: str, ranges, default: str | None) -> str:
    arms = []
    for label, lo, hi in ranges:
        cond = " AND ".join(x for x in [f"{c} >= {lo}" if lo is not None else "",
                                         f"{c} <= {hi}" if hi is not None else ""] if x) or "true"
        arms.append(f"WHEN {cond} THEN '{label}'")
    tail = f" ELSE '{default}'" if default is not None else ""
    return "CASE " + " ".join(arms) + tail + " END"


def _coarse_age(c: str) -> str:
    raw = f"COALESCE({c}, 'nan')"
    lab = " ".join(f"WHEN contains({raw}, '{n}') THEN '{g}'" for n, g in preset.COARSE_LABEL_RULES)
    sent = ", ".join(f"'{s}'" for s in preset.AGE_SENTINELS)
    yr = f"TRY_CAST(trim({raw}) AS INTEGER)"
    return (f"CASE WHEN {raw} IN ({sent}) THEN 'Unknown' "
            f"WHEN contains({raw}, 'England and Wales') THEN (CASE {lab} ELSE 'Other' END) "
            f"WHEN regexp_full_match({raw}, '\\s*[+-]?[0-9]+\\s*') AND {yr} IS NOT NULL THEN "
            f"{_range_case(yr, preset.COARSE_AGE_BANDS, 'Other')} ELSE 'Other' END")


def _fuel_keyword(c: str) -> str:
    t = f"lower(regexp_replace(COALESCE({c}, 'nan'), '^\\s+|\\s+$', '', 'g'))"
    arms = []
    for needles, group in preset.FUEL_KEYWORDS:
        cond = " OR ".join(f"contains({t}, '{n}')" for n in needles)
        arms.append(f"WHEN {cond} THEN '{group}'")
    return "CASE " + " ".join(arms) + f" ELSE '{preset.FUEL_KEYWORD_DEFAULT}' END"


SELECT_ARCHIVE_FILES_SQL = SELECTED_ARCHIVES_SQL + " ORDER BY file_name"
INGEST_ARCHIVES_SQL = CORE_ROWS_CTE + "\nSELECT * FROM core"
CLEAN_CERTIFICATES_SQL = CLEAN_ROWS_CTE + "\nSELECT * FROM clean"
BUILD_FEATURE_TABLE_SQL = F_ + "\nSELECT * FROM features"

API_YEARLY_TRENDS_SQL = F_ + """
SELECT YEAR, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc, avg(CO2_EMISSIONS_CURRENT) AS mean_co2
FROM features WHERE YEAR IS NOT NULL GROUP BY YEAR ORDER BY YEAR"""

API_POLICY_SUMMARY_SQL = F_ + f"""
SELECT POLICY_PERIOD, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc,
       avg(CO2_EMISSIONS_CURRENT) AS mean_co2, avg(CAST(BELOW_C AS DOUBLE)) AS below_c_share
FROM features WHERE POLICY_PERIOD IS NOT NULL GROUP BY POLICY_PERIOD ORDER BY {_PERIOD_RANK}"""

PERIOD_SUMMARY_SQL = F_ + f"""
SELECT POLICY_PERIOD, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc,
       median(CURRENT_ENERGY_EFFICIENCY) AS median_epc, avg(CO2_EMISSIONS_CURRENT) AS mean_co2,
       median(CO2_EMISSIONS_CURRENT) AS median_co2, avg(CAST(BELOW_C AS DOUBLE)) AS below_c_share,
       CAST(count(LMK_KEY) AS BIGINT) AS n_cert
FROM features WHERE POLICY_PERIOD IS NOT NULL GROUP BY POLICY_PERIOD ORDER BY {_PERIOD_RANK}"""

PERIOD_SUMMARY_DISTINCT_SQL = F_ + f"""
SELECT POLICY_PERIOD, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc,
       median(CURRENT_ENERGY_EFFICIENCY) AS median_epc, avg(CO2_EMISSIONS_CURRENT) AS mean_co2,
       median(CO2_EMISSIONS_CURRENT) AS median_co2, 100 * avg(CAST(BELOW_C AS DOUBLE)) AS below_c_pct,
       CAST(count(DISTINCT LMK_KEY) AS BIGINT) AS n_cert
FROM features WHERE POLICY_PERIOD IS NOT NULL GROUP BY POLICY_PERIOD ORDER BY {_PERIOD_RANK}"""

RATING_DISTRIBUTION_SQL = F_ + f""",
c AS (SELECT CURRENT_ENERGY_RATING AS rating, count(*) AS n FROM features
      WHERE CURRENT_ENERGY_RATING IN ('A','B','C','D','E','F','G') GROUP BY 1)
SELECT l.rating, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_cert,
       COALESCE(c.n, 0) / (SELECT CAST(sum(n) AS DOUBLE) FROM c) AS share
FROM {_RATINGS} l LEFT JOIN c USING (rating) ORDER BY l.rating__rank"""

AGE_BAND_RATING_COUNTS_SQL = F_ + f""",
ages AS (SELECT * FROM (VALUES {", ".join(f"('{b}', {i})" for i, b in enumerate(preset.FINE_AGE_BANDS))}) t(age_group, ra)),
c AS (SELECT {_fine_age('AGE_BAND_STD')} AS age_group, CURRENT_ENERGY_RATING AS rating, count(*) AS n
      FROM features GROUP BY 1, 2)
SELECT a.age_group, l.rating, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_cert
FROM ages a CROSS JOIN {_RATINGS} l LEFT JOIN c ON c.age_group = a.age_group AND c.rating = l.rating
ORDER BY a.ra, l.rating__rank"""

COMPLETE_LEVEL_COUNTS_SQL = F_ + f""",
c AS (SELECT POLICY_PERIOD, CURRENT_ENERGY_RATING AS rating, count(*) AS n FROM features GROUP BY 1, 2)
SELECT p.POLICY_PERIOD, l.rating, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_cert
FROM {_PERIODS} p CROSS JOIN {_RATINGS} l
LEFT JOIN c ON c.POLICY_PERIOD = p.POLICY_PERIOD AND c.rating = l.rating
ORDER BY p.POLICY_PERIOD__rank, l.rating__rank"""

CO2_BY_FUEL_BOX_SQL = F_ + """,
r AS (SELECT MAIN_FUEL_STD, CO2_EMISSIONS_CURRENT AS v FROM features WHERE CO2_EMISSIONS_CURRENT BETWEEN 0 AND 30),
q AS (SELECT MAIN_FUEL_STD, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM r GROUP BY 1)
SELECT q.MAIN_FUEL_STD, CAST(q.n AS BIGINT) AS n, q1, median, q3,
       min(CASE WHEN v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
       max(CASE WHEN v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
       CAST(count(*) FILTER (WHERE NOT (v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS BIGINT) AS n_outliers
FROM q JOIN r USING (MAIN_FUEL_STD) GROUP BY q.MAIN_FUEL_STD, q.n, q1, median, q3 ORDER BY 1"""

AUTHORITY_TREND_COMPARISON_SQL = F_ + f"""
SELECT YEAR, LOCAL_AUTHORITY_LABEL, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc FROM features
WHERE LOCAL_AUTHORITY_LABEL IN ('{preset.COMPARE_AUTHORITIES[0]}', '{preset.COMPARE_AUTHORITIES[1]}')
  AND YEAR IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def _correlation_sql() -> str:
    cols = preset.CORRELATION_COLUMNS
    parts = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = (f"regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0")
            r = "1.0" if a == b else f"greatest(-1.0, least(1.0, corr({b}, {a})))"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {ok} THEN {r} END AS r, "
                         f"CAST(regr_count({b}, {a}) AS BIGINT) AS n_pairs, {i} AS i, {j} AS j FROM x")
    cast = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return (F_ + f",\nx AS (SELECT {cast} FROM features)\nSELECT col_a, col_b, r, n_pairs FROM (\n"
            + "\nUNION ALL\n".join(parts) + "\n) ORDER BY i, j")


CORRELATION_MATRIX_SQL = _correlation_sql()

GROUP_STATS_SQL = F_ + """
SELECT YEAR, avg(CURRENT_ENERGY_EFFICIENCY) AS mean, median(CURRENT_ENERGY_EFFICIENCY) AS median,
       CAST(count(LMK_KEY) AS BIGINT) AS n
FROM features WHERE YEAR IS NOT NULL GROUP BY YEAR ORDER BY YEAR"""

SEGMENT_TRENDS_SQL = F_ + """
SELECT YEAR, PROPERTY_TYPE, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc, CAST(count(*) AS BIGINT) AS n
FROM features WHERE YEAR IS NOT NULL AND PROPERTY_TYPE IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

THRESHOLD_SHARE_SQL = F_ + f"""
SELECT YEAR, LOCAL_AUTHORITY_LABEL,
       100 * avg(CAST(CURRENT_ENERGY_EFFICIENCY < {preset.BELOW_C_THRESHOLD} AS DOUBLE)) AS below_c_pct,
       CAST(count(*) AS BIGINT) AS n
FROM features WHERE YEAR IS NOT NULL AND LOCAL_AUTHORITY_LABEL IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

VALUE_COUNTS_SQL = F_ + """
SELECT MAIN_FUEL_STD, CAST(count(*) AS BIGINT) AS n,
       count(*) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM features WHERE MAIN_FUEL_STD IS NOT NULL GROUP BY 1 ORDER BY n DESC, MAIN_FUEL_STD"""

TWO_WAY_COUNTS_SQL = F_ + """
SELECT YEAR, MAIN_FUEL_STD, CAST(count(LMK_KEY) AS BIGINT) AS n_cert FROM features
WHERE YEAR IS NOT NULL AND MAIN_FUEL_STD IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

FUEL_SHARE_BY_YEAR_SQL = F_ + """
SELECT YEAR, MAIN_FUEL_STD, CAST(count(*) AS BIGINT) AS n,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY YEAR) AS DOUBLE) AS fuel_share
FROM features WHERE YEAR IS NOT NULL AND MAIN_FUEL_STD IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def _distinct_values_sql() -> str:
    value = {"LOG_FLOOR_AREA": "round(LOG_FLOOR_AREA, 9)"}
    parts = [f"SELECT {i} AS i, '{c}' AS \"column\", count(DISTINCT {value.get(c, c)}) AS n_distinct, count(*) - count({c}) AS n_null FROM features"
             for i, c in enumerate(FEATURE_COLUMNS)]
    return F_ + ' SELECT "column", n_distinct, n_null FROM (' + " UNION ALL ".join(parts) + ") ORDER BY i"


DISTINCT_VALUES_SQL = _distinct_values_sql()

_LETTERS = preset.RATING_LETTERS
RATING_MIX_BY_PERIOD_SQL = F_ + f""",
r AS (SELECT POLICY_PERIOD, CURRENT_ENERGY_RATING AS rating FROM features
      WHERE POLICY_PERIOD IS NOT NULL AND CURRENT_ENERGY_RATING IN ('A','B','C','D','E','F','G'))
SELECT POLICY_PERIOD, {", ".join(f"100.0 * count(*) FILTER (WHERE rating = '{x}') / count(*) AS {x}" for x in _LETTERS)}
FROM r GROUP BY POLICY_PERIOD ORDER BY {_PERIOD_RANK}"""

LONG_SHARE_TABLE_SQL = F_ + f""",
r AS (SELECT POLICY_PERIOD, CURRENT_ENERGY_RATING AS rating FROM features
      WHERE POLICY_PERIOD IS NOT NULL AND CURRENT_ENERGY_RATING IN ('A','B','C','D','E','F','G')),
tot AS (SELECT POLICY_PERIOD, count(*) AS t FROM r GROUP BY 1),
c AS (SELECT POLICY_PERIOD, rating, count(*) AS n FROM r GROUP BY 1, 2)
SELECT p.POLICY_PERIOD, l.rating, 100.0 * COALESCE(c.n, 0) / tot.t AS pct
FROM tot JOIN {_PERIODS} p USING (POLICY_PERIOD) CROSS JOIN {_RATINGS} l
LEFT JOIN c ON c.POLICY_PERIOD = p.POLICY_PERIOD AND c.rating = l.rating
ORDER BY p.POLICY_PERIOD__rank, l.rating__rank"""

_L, _R = preset.COMPARE_AUTHORITIES
AGE_MIX_BY_AUTHORITY_SQL = F_ + f""",
r AS (SELECT LOCAL_AUTHORITY_LABEL AS label, {_coarse_age('CONSTRUCTION_AGE_BAND')} AS age_group
      FROM features WHERE LOCAL_AUTHORITY_LABEL IN ('{_L}', '{_R}')),
c AS (SELECT age_group, count(*) FILTER (WHERE label = '{_L}') AS nl,
             count(*) FILTER (WHERE label = '{_R}') AS nr FROM r GROUP BY 1)
SELECT age_group,
       COALESCE(0.0 - nl / NULLIF(CAST((SELECT sum(nl) FROM c) AS DOUBLE), 0), 0.0) AS left_share,
       COALESCE(nr / NULLIF(CAST((SELECT sum(nr) FROM c) AS DOUBLE), 0), 0.0) AS right_share
FROM c ORDER BY age_group"""

CO2_PERIOD_CHANGE_SQL = F_ + f""",
m AS (SELECT avg(CO2_EMISSIONS_CURRENT) FILTER (WHERE POLICY_PERIOD = '{preset.POLICY_ORDER[0]}') AS s,
             avg(CO2_EMISSIONS_CURRENT) FILTER (WHERE POLICY_PERIOD = '{preset.POLICY_ORDER[-1]}') AS e
      FROM features)
SELECT s AS start_co2, e AS end_co2, CASE WHEN s IS NOT NULL AND s <> 0 THEN 100 * (s - e) / s END AS reduction_pct
FROM m"""

HISTOGRAM_SQL = F_ + """,
v AS (SELECT CAST(CURRENT_ENERGY_EFFICIENCY AS DOUBLE) AS v FROM features
      WHERE CURRENT_ENERGY_EFFICIENCY IS NOT NULL AND NOT isnan(CURRENT_ENERGY_EFFICIENCY)),
b0 AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM b0),
w AS (SELECT lo, (hi - lo) / 40 AS w FROM b),
c AS (SELECT least(CAST(floor((v - lo) / w) AS INTEGER) + 1, 40) AS bin, count(*) AS n FROM v, w GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 41))
SELECT g.bin, lo + (g.bin - 1) * w AS bin_lo, lo + g.bin * w AS bin_hi, CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN w LEFT JOIN c USING (bin) ORDER BY g.bin"""

TYPICAL_PROFILE_SQL = F_ + f""",
r AS (SELECT * FROM features WHERE POLICY_PERIOD IS NOT NULL),
m AS (SELECT AGE_BAND_STD FROM r WHERE AGE_BAND_STD IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, AGE_BAND_STD LIMIT 1),
med AS (SELECT median(NUMBER_HABITABLE_ROOMS) AS rooms, median(TOTAL_FLOOR_AREA) AS area FROM r)
SELECT p.POLICY_PERIOD, 'House' AS PROPERTY_TYPE, 'Owner-occupied' AS TENURE_STD, m.AGE_BAND_STD,
       CAST(med.rooms AS DOUBLE) AS NUMBER_HABITABLE_ROOMS, CAST(med.area AS DOUBLE) AS TOTAL_FLOOR_AREA,
       ln(med.area) AS LOG_FLOOR_AREA
FROM (SELECT DISTINCT POLICY_PERIOD FROM r) p CROSS JOIN m CROSS JOIN med
ORDER BY {_PERIOD_RANK.replace('POLICY_PERIOD', 'p.POLICY_PERIOD')}"""

ALTERNATIVE_PERIOD_CALENDARS_SQL = F_ + f"""
SELECT YEAR, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN YEAR IS NOT NULL THEN {_range_case('YEAR', preset.CALENDAR_A, None)} END AS scheme_a,
       CASE WHEN YEAR IS NOT NULL THEN {_range_case('YEAR', preset.CALENDAR_B, None)} END AS scheme_b,
       CASE WHEN YEAR IS NOT NULL THEN {_range_case('YEAR', preset.CALENDAR_C, preset.CALENDAR_C_OTHER)} END AS scheme_c,
       YEAR >= {preset.POST_CED_WAVE_FROM} AS post_ced_wave,
       CASE WHEN YEAR IS NULL THEN NULL WHEN YEAR < {preset.MEES_FROM} THEN 'Pre' ELSE 'Post' END AS mees_period
FROM features GROUP BY YEAR ORDER BY YEAR NULLS FIRST"""

TOP_TYPE_YEARLY_MEANS_SQL = F_ + """,
top AS (SELECT PROPERTY_TYPE FROM features WHERE PROPERTY_TYPE IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, PROPERTY_TYPE LIMIT 5)
SELECT YEAR, PROPERTY_TYPE, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc, CAST(count(*) AS BIGINT) AS n
FROM features WHERE PROPERTY_TYPE IN (SELECT PROPERTY_TYPE FROM top) AND YEAR IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""

RANK_AUTHORITIES_SQL = F_ + """
SELECT LOCAL_AUTHORITY_LABEL, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY avg(CURRENT_ENERGY_EFFICIENCY) ASC NULLS LAST, LOCAL_AUTHORITY_LABEL) AS INTEGER) AS rank
FROM features WHERE LOCAL_AUTHORITY_LABEL IS NOT NULL GROUP BY 1 ORDER BY rank"""

LATEST_YEARS_SQL = F_ + """
SELECT YEAR, CAST(row_number() OVER (ORDER BY YEAR DESC) AS INTEGER) AS recency
FROM (SELECT DISTINCT YEAR FROM features WHERE YEAR IS NOT NULL) ORDER BY YEAR DESC LIMIT 2"""

TOP_EMITTERS_SQL = F_ + """
SELECT CAST(row_number() OVER (ORDER BY CO2_EMISSIONS_CURRENT DESC, LMK_KEY, YEAR NULLS FIRST,
            LOCAL_AUTHORITY_LABEL NULLS FIRST, TOTAL_FLOOR_AREA NULLS FIRST) AS INTEGER) AS rank,
       LMK_KEY, LOCAL_AUTHORITY_LABEL, YEAR, CO2_EMISSIONS_CURRENT, TOTAL_FLOOR_AREA
FROM features WHERE CO2_EMISSIONS_CURRENT IS NOT NULL ORDER BY rank LIMIT 100"""

AUTHORITY_YEAR_PANEL_SQL = F_ + f"""
SELECT LOCAL_AUTHORITY, YEAR,
       CASE {" ".join(f"WHEN YEAR BETWEEN {lo} AND {hi} THEN '{p}'" for p, lo, hi in preset.POLICY_PERIODS)} END AS POLICY_PERIOD,
       CAST(count(*) AS BIGINT) AS n, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc,
       avg(CO2_EMISSIONS_CURRENT) AS mean_co2, avg(CAST(BELOW_C AS DOUBLE)) AS below_c_share,
       avg(CAST(HAS_MAINS_GAS AS DOUBLE)) AS gas_share, max(NEW_BUILD_SHARE) AS new_build_share
FROM features WHERE LOCAL_AUTHORITY IS NOT NULL AND YEAR IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

COARSE_AGE_BAND_GROUPS_SQL = F_ + f"""
SELECT CONSTRUCTION_AGE_BAND, {_coarse_age('CONSTRUCTION_AGE_BAND')} AS age_group, CAST(count(*) AS BIGINT) AS n
FROM features GROUP BY 1 ORDER BY 1 NULLS FIRST"""

FUEL_KEYWORD_GROUPS_SQL = F_ + f"""
SELECT MAIN_FUEL, {_fuel_keyword('MAIN_FUEL')} AS fuel_group, CAST(count(*) AS BIGINT) AS n
FROM features GROUP BY 1 ORDER BY 1 NULLS FIRST"""

STRICT_PLAUSIBILITY_FILTER_SQL = F_ + """
SELECT * FROM features
WHERE CURRENT_ENERGY_EFFICIENCY BETWEEN 1 AND 100 AND POTENTIAL_ENERGY_EFFICIENCY BETWEEN 1 AND 100
  AND TOTAL_FLOOR_AREA BETWEEN 20 AND 500 AND ENERGY_CONSUMPTION_CURRENT BETWEEN 50 AND 5000
  AND CO2_EMISSIONS_CURRENT BETWEEN 0 AND 30 AND NUMBER_HABITABLE_ROOMS BETWEEN 1 AND 20
  AND NUMBER_HEATED_ROOMS BETWEEN 1 AND 20"""


def _iqr_sql() -> str:
    cols = ["CURRENT_ENERGY_EFFICIENCY", "TOTAL_FLOOR_AREA", "ENERGY_CONSUMPTION_CURRENT",
            "CO2_EMISSIONS_CURRENT"]
    parts = [F_]
    prev = "features"
    for i, c in enumerate(cols):
        parts.append(f""",
b{i} AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM {prev}),
s{i} AS (SELECT {prev}.* FROM {prev}, b{i}
         WHERE {c} BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))""")
        prev = f"s{i}"
    return "".join(parts) + f"\nSELECT * FROM {prev}"


IQR_OUTLIER_TRIM_SQL = _iqr_sql()

DATASET_MANIFEST_SQL = F_ + f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
       [{", ".join(f"'{c}'" for c in FEATURE_COLUMNS)}] AS columns,
       CAST(min(YEAR) AS INTEGER) AS year_min, CAST(max(YEAR) AS INTEGER) AS year_max,
       CAST(count(DISTINCT LOCAL_AUTHORITY) AS BIGINT) AS local_authorities,
       (SELECT map_from_entries(list(struct_pack(k := POLICY_PERIOD, v := CAST(n AS BIGINT))))
        FROM (SELECT POLICY_PERIOD, count(*) AS n FROM features WHERE POLICY_PERIOD IS NOT NULL GROUP BY 1))
         AS policy_period_counts
FROM features"""


def _missingness_sql() -> str:
    parts = []
    for c in FEATURE_COLUMNS:
        test = f"{c} IS NULL"
        parts.append(f"SELECT '{c}' AS \"column\", 100.0 * count(*) FILTER (WHERE {test}) / count(*) AS missing_pct FROM features")
    return (F_ + ",\nm AS (" + " UNION ALL ".join(parts) + ")\n"
            "SELECT \"column\", missing_pct, CAST(row_number() OVER (ORDER BY missing_pct DESC, \"column\") AS INTEGER) AS rank "
            "FROM m ORDER BY rank LIMIT 25")


QUALITY_MISSINGNESS_SQL = _missingness_sql()

DUPLICATE_KEYS_SQL = """
WITH k AS (SELECT LMK_KEY, count(*) AS n FROM certificates GROUP BY 1),
e AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM certificates))
SELECT CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(count(LMK_KEY) AS BIGINT) AS n_keys,
       CAST(COALESCE(sum(n) FILTER (WHERE LMK_KEY IS NULL), 0) AS BIGINT) AS n_null_keys,
       CAST(sum(n) - COALESCE(sum(n) FILTER (WHERE LMK_KEY IS NULL), 0) - count(LMK_KEY) AS BIGINT) AS n_duplicate_rows,
       CAST(sum(n) - (SELECT n FROM e) AS BIGINT) AS n_exact_repeats,
       CAST(count(*) FILTER (WHERE LMK_KEY IS NOT NULL AND n > 1) AS BIGINT) AS n_keys_repeated
FROM k"""

_CORE_NAMES = ", ".join(preset.CORE_COLUMN_NAMES)
DEDUPE_LATEST_PER_DWELLING_SQL = CORE_ROWS_CTE + f""",
d AS (SELECT *, CASE WHEN regexp_full_match(LODGEMENT_DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(LODGEMENT_DATE, '%Y-%m-%d') AS DATE) END AS __d
      FROM core WHERE BUILDING_REFERENCE_NUMBER IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY BUILDING_REFERENCE_NUMBER
                ORDER BY (__d IS NULL) DESC, __d DESC, LMK_KEY DESC) AS rn FROM d)
SELECT {_CORE_NAMES} FROM r WHERE rn = 1 ORDER BY BUILDING_REFERENCE_NUMBER"""

DWELLING_REPEAT_CHANGES_SQL = CORE_ROWS_CTE + """,
study AS (SELECT la_label FROM authorities WHERE region = 'South West' AND valid_to_year IS NULL),
u AS (SELECT DISTINCT BUILDING_REFERENCE_NUMBER, LMK_KEY,
             CAST(try_strptime(LODGEMENT_DATE, '%Y-%m-%d') AS DATE) AS d, CURRENT_ENERGY_EFFICIENCY AS e
      FROM core
      WHERE LOCAL_AUTHORITY_LABEL IN (SELECT la_label FROM study) AND BUILDING_REFERENCE_NUMBER IS NOT NULL
        AND regexp_full_match(LODGEMENT_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_strptime(LODGEMENT_DATE, '%Y-%m-%d') IS NOT NULL
        AND CURRENT_ENERGY_EFFICIENCY BETWEEN 1 AND 100),
o AS (SELECT *, row_number() OVER (PARTITION BY BUILDING_REFERENCE_NUMBER ORDER BY d, LMK_KEY, e) AS a,
             row_number() OVER (PARTITION BY BUILDING_REFERENCE_NUMBER ORDER BY d DESC, LMK_KEY DESC, e DESC) AS z,
             count(*) OVER (PARTITION BY BUILDING_REFERENCE_NUMBER) AS n FROM u)
SELECT f.BUILDING_REFERENCE_NUMBER, CAST(f.n AS BIGINT) AS n_certs, f.d AS first_date, l.d AS last_date,
       f.e AS first_epc, l.e AS last_epc, l.e - f.e AS change, CAST(l.d - f.d AS INTEGER) AS days
FROM o f JOIN o l ON f.BUILDING_REFERENCE_NUMBER = l.BUILDING_REFERENCE_NUMBER AND f.a = 1 AND l.z = 1
WHERE f.n >= 2 ORDER BY 1"""

UPSERT_CERTIFICATES_SQL = """
WITH v AS (SELECT c.*, a.published_at AS __p FROM certificates c
           LEFT JOIN archive_files a ON a.file_name = c.SOURCE_ARCHIVE),
r AS (SELECT *, row_number() OVER (PARTITION BY LMK_KEY ORDER BY (__p IS NOT NULL) DESC, __p DESC,
                SOURCE_ARCHIVE DESC) AS rn FROM v WHERE LMK_KEY IS NOT NULL)
SELECT * EXCLUDE (__p, rn) FROM r WHERE rn = 1"""

ARCHIVE_INGEST_AUDIT_SQL = CLEAN_ROWS_CTE.replace(
    "core AS (\n  SELECT ", "core AS (\n  SELECT SOURCE_ARCHIVE, ").replace(
    "clean0 AS (\n  SELECT LMK_KEY,", "clean0 AS (\n  SELECT SOURCE_ARCHIVE, LMK_KEY,") + """,
per AS (SELECT SOURCE_ARCHIVE AS file_name, count(*) AS n_rows, count(DISTINCT LMK_KEY) AS n_keys,
               count(*) FILTER (WHERE LOCAL_AUTHORITY_LABEL IN (SELECT la_label FROM study)) AS n_region,
               count(*) FILTER (WHERE NOT COALESCE(regexp_full_match(LODGEMENT_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 AND try_strptime(LODGEMENT_DATE, '%Y-%m-%d') IS NOT NULL, false)) AS n_bad_date
        FROM core GROUP BY 1),
cl AS (SELECT SOURCE_ARCHIVE AS file_name, count(*) AS n_clean FROM clean GROUP BY 1)
SELECT s.file_name, CAST(COALESCE(n_rows, 0) AS BIGINT) AS n_rows, CAST(COALESCE(n_keys, 0) AS BIGINT) AS n_keys,
       CAST(COALESCE(n_region, 0) AS BIGINT) AS n_region, CAST(COALESCE(n_bad_date, 0) AS BIGINT) AS n_bad_date,
       CAST(COALESCE(n_clean, 0) AS BIGINT) AS n_clean
FROM selected s LEFT JOIN per USING (file_name) LEFT JOIN cl USING (file_name) ORDER BY 1"""

_NUMERIC = set([c for c, t in preset.CORE_COLUMNS if t == "double"] + [
    "YEAR", "EFFICIENCY_GAP", "EPC_BAND_SCORE", "LOG_FLOOR_AREA", "NEW_BUILD_SHARE"]
    + [f"{c}_MISSING" for c in preset.IMPUTE_FLAG_COLUMNS])


def _describe_sql() -> str:
    parts = []
    for i, c in enumerate(FEATURE_COLUMNS[:30]):
        if c in _NUMERIC:
            x = f"CAST({c} AS DOUBLE)"
            parts.append(
                f"SELECT '{c}' AS \"column\", CAST(count({c}) AS BIGINT) AS count, avg({x}) AS mean, "
                f"stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS q25, "
                f"quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75, max({x}) AS max, "
                f"CAST(NULL AS BIGINT) AS n_unique, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq, "
                f"{i} AS i FROM features")
        else:
            freq = (f"(SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM features WHERE {c} IS NOT NULL "
                    f"GROUP BY 1 ORDER BY n DESC, v LIMIT 1)")
            parts.append(
                f"SELECT '{c}' AS \"column\", CAST(count({c}) AS BIGINT) AS count, "
                f"CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, "
                f"CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75, "
                f"CAST(NULL AS DOUBLE) AS max, CAST(count(DISTINCT {c}) AS BIGINT) AS n_unique, "
                f"(SELECT v FROM {freq}) AS top, (SELECT CAST(n AS BIGINT) FROM {freq}) AS freq, "
                f"{i} AS i FROM features")
    return (F_ + "\nSELECT \"column\", count, mean, std, min, q25, q50, q75, max, n_unique, top, freq FROM (\n"
            + "\nUNION ALL\n".join(parts) + "\n) ORDER BY i")


DESCRIBE_COLUMNS_SQL = _describe_sql()


def _mean_drift_sql() -> str:
    recent = "YEAR IN (SELECT YEAR FROM recent)"
    parts = [f"SELECT '{c}' AS \"column\", avg(CAST({c} AS DOUBLE)) FILTER (WHERE {recent}) AS recent_mean, "
             f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE YEAR IS NULL OR NOT ({recent})) AS prev_mean FROM features"
             for c in FEATURE_COLUMNS if c in _NUMERIC]
    return (F_ + ",\nrecent AS (SELECT DISTINCT YEAR FROM features WHERE YEAR IS NOT NULL ORDER BY YEAR DESC LIMIT 2),\n"
            "m AS (" + " UNION ALL ".join(parts) + ")\n"
            "SELECT \"column\", recent_mean, prev_mean, recent_mean - prev_mean AS mean_diff FROM m "
            "ORDER BY abs(recent_mean - prev_mean) DESC NULLS LAST, \"column\" LIMIT 25")


MEAN_DRIFT_SQL = _mean_drift_sql()

KERNEL_DENSITY_SQL = F_ + """,
r AS (SELECT POLICY_PERIOD AS g, CAST(CURRENT_ENERGY_EFFICIENCY AS DOUBLE) AS v FROM features
      WHERE POLICY_PERIOD IS NOT NULL AND CURRENT_ENERGY_EFFICIENCY IS NOT NULL),
o AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n_all FROM r),
s AS (SELECT g, count(*) AS n_g, stddev_samp(v) * pow(count(*), -0.2) AS h FROM r GROUP BY g
      HAVING count(*) >= 2 AND stddev_samp(v) > 0),
grid AS (SELECT i, lo + i * (hi - lo) / 199 AS xx, CASE WHEN i = 199 THEN hi ELSE lo + i * (hi - lo) / 199 END AS x
         FROM range(200) t(i), o)
SELECT r.g AS POLICY_PERIOD, grid.x,
       sum(exp(-0.5 * ((grid.xx - r.v) / s.h) * ((grid.xx - r.v) / s.h)) / (sqrt(2 * pi()) * s.h))
         / (SELECT n_all FROM o) AS density
FROM r JOIN s USING (g) CROSS JOIN grid GROUP BY r.g, grid.i, grid.x"""

INGEST_UNREAD_ARCHIVES_SQL = """
SELECT a.file_name FROM archive_files a
WHERE starts_with(a.file_name, 'domestic-') AND ends_with(a.file_name, '.zip')
  AND split_part(a.file_name, '-', 2) IN
      (SELECT la_code FROM authorities WHERE region = '""" + preset.STUDY_REGION + """')
  AND a.file_name NOT IN (SELECT DISTINCT SOURCE_ARCHIVE FROM certificates WHERE SOURCE_ARCHIVE IS NOT NULL)
ORDER BY file_name"""

EXPORT_CSV_PARTS_SQL = CLEAN_ROWS_CTE + """
SELECT * REPLACE (""" + ", ".join(f"NULLIF({c}, '') AS {c}" for c in preset.CLEAN_SOURCE_COLUMNS if dict(preset.CORE_COLUMNS)[c] == "string" and c != "LODGEMENT_DATE") + """)
FROM clean"""

MERGED_AUTHORITY_PANEL_SQL = CORE_ROWS_CTE.replace("WITH", "WITH RECURSIVE", 1) + f""",
steps AS (
  SELECT la_code AS code, la_code AS now, 0 AS n FROM authorities
  UNION ALL
  SELECT s.code, b.la_code, s.n + 1 FROM steps s JOIN authorities a ON a.la_code = s.now JOIN authorities b ON b.la_code = a.successor_code WHERE s.n < 50
),
today AS (
  SELECT s.code, a.la_code, a.la_label FROM steps s JOIN authorities a ON a.la_code = s.now
  WHERE a.region = '{preset.STUDY_REGION}' AND (a.successor_code IS NULL OR a.successor_code NOT IN (SELECT la_code FROM authorities))
)
SELECT t.la_code, CAST(year(try_strptime(LODGEMENT_DATE, '%Y-%m-%d')) AS INTEGER) AS YEAR, t.la_label, count(*) AS n,
       count(*) FILTER (WHERE LOCAL_AUTHORITY <> t.la_code) AS n_predecessor, avg(CURRENT_ENERGY_EFFICIENCY) AS mean_epc,
       avg(CO2_EMISSIONS_CURRENT) AS mean_co2, avg(CAST(CURRENT_ENERGY_EFFICIENCY < {preset.BELOW_C_THRESHOLD} AS DOUBLE)) AS below_c_share
FROM core JOIN today t ON t.code = LOCAL_AUTHORITY
WHERE regexp_full_match(LODGEMENT_DATE, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(LODGEMENT_DATE, '%Y-%m-%d') IS NOT NULL
  AND POTENTIAL_ENERGY_EFFICIENCY >= CURRENT_ENERGY_EFFICIENCY AND TOTAL_FLOOR_AREA BETWEEN 20 AND 1000 AND CO2_EMISSIONS_CURRENT BETWEEN 0 AND 30
  AND CURRENT_ENERGY_EFFICIENCY BETWEEN 1 AND 100 AND POTENTIAL_ENERGY_EFFICIENCY BETWEEN 1 AND 100
GROUP BY ALL"""

EFFICIENCY_CHANGE_DECOMPOSITION_SQL = FEATURE_ROWS_CTE + f""",
scored AS (SELECT LOCAL_AUTHORITY_LABEL AS g, {_PERIOD_RANK} AS p, POLICY_PERIOD AS period, CURRENT_ENERGY_EFFICIENCY AS e,
                  concat_ws('|', COALESCE(PROPERTY_TYPE, '-'), COALESCE(AGE_BAND_STD, '-'), COALESCE(TENURE_STD, '-'), COALESCE(MAIN_FUEL_STD, '-')) AS kind
           FROM features WHERE POLICY_PERIOD IS NOT NULL),
everyone AS (SELECT * FROM scored UNION ALL SELECT '(all)', p, period, e, kind FROM scored),
whole AS (SELECT g, p, period, count(*) AS n, avg(e) AS mean FROM everyone GROUP BY ALL),
pairs AS (SELECT b.g, a.p AS p0, b.p AS p1, a.period AS from_period, b.period AS to_period, a.n AS n_from, b.n AS n_to, a.mean AS mean0, b.mean AS mean1
          FROM whole b JOIN whole a ON a.g = b.g AND a.p = (SELECT max(p) FROM whole w WHERE w.g = b.g AND w.p < b.p)),
kinds AS (SELECT g, p, kind, count(*) AS n, avg(e) AS m FROM everyone GROUP BY ALL),
sides AS (SELECT q.*, k.kind, (SELECT n / q.n_from FROM kinds a WHERE a.g = q.g AND a.p = q.p0 AND a.kind = k.kind) AS s0,
                 (SELECT m FROM kinds a WHERE a.g = q.g AND a.p = q.p0 AND a.kind = k.kind) AS m0,
                 (SELECT n / q.n_to FROM kinds a WHERE a.g = q.g AND a.p = q.p1 AND a.kind = k.kind) AS s1,
                 (SELECT m FROM kinds a WHERE a.g = q.g AND a.p = q.p1 AND a.kind = k.kind) AS m1
          FROM pairs q JOIN (SELECT DISTINCT g, kind FROM kinds) k ON k.g = q.g)
SELECT g AS LOCAL_AUTHORITY_LABEL, from_period, to_period, n_from, n_to, mean1 - mean0 AS change,
       COALESCE(sum((s0 + s1) / 2 * (m1 - m0)), 0) AS within,
       COALESCE(sum((s1 - s0) * ((m0 + m1) / 2 - (mean0 + mean1) / 2)), 0) AS mix,
       COALESCE(sum(s1 * (m1 - (mean0 + mean1) / 2)) FILTER (WHERE s0 IS NULL), 0) - COALESCE(sum(s0 * (m0 - (mean0 + mean1) / 2)) FILTER (WHERE s1 IS NULL), 0) AS unmatched
FROM sides GROUP BY g, from_period, to_period, n_from, n_to, mean0, mean1"""
