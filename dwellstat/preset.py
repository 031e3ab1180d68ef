"""Energy-certificate constants: column layouts, recode maps, calendars and ranges.

Every operator takes these as defaults, so a caller can pass other maps or
lists without touching the operator code.
"""

from __future__ import annotations

# Region whose current authorities form the study area.
STUDY_REGION = "South West"

# The 31 core columns kept when merging bulk extracts, in extract order,
# with their declared types.
CORE_COLUMNS: list[tuple[str, str]] = [
    ("LMK_KEY", "string"),
    ("BUILDING_REFERENCE_NUMBER", "string"),
    ("POSTCODE", "string"),
    ("POSTTOWN", "string"),
    ("COUNTY", "string"),
    ("LOCAL_AUTHORITY", "string"),
    ("LOCAL_AUTHORITY_LABEL", "string"),
    ("LODGEMENT_DATE", "string"),
    ("CURRENT_ENERGY_RATING", "string"),
    ("POTENTIAL_ENERGY_RATING", "string"),
    ("CURRENT_ENERGY_EFFICIENCY", "double"),
    ("POTENTIAL_ENERGY_EFFICIENCY", "double"),
    ("ENERGY_CONSUMPTION_CURRENT", "double"),
    ("ENERGY_CONSUMPTION_POTENTIAL", "double"),
    ("CO2_EMISSIONS_CURRENT", "double"),
    ("CO2_EMISSIONS_POTENTIAL", "double"),
    ("CO2_EMISS_CURR_PER_FLOOR_AREA", "double"),
    ("TOTAL_FLOOR_AREA", "double"),
    ("PROPERTY_TYPE", "string"),
    ("BUILT_FORM", "string"),
    ("CONSTRUCTION_AGE_BAND", "string"),
    ("NUMBER_HABITABLE_ROOMS", "double"),
    ("NUMBER_HEATED_ROOMS", "double"),
    ("FLOOR_HEIGHT", "double"),
    ("MECHANICAL_VENTILATION", "string"),
    ("MAIN_FUEL", "string"),
    ("MAIN_HEATING_CONTROLS", "string"),
    ("LOW_ENERGY_LIGHTING", "double"),
    ("MAINS_GAS_FLAG", "string"),
    ("TENURE", "string"),
    ("TRANSACTION_TYPE", "string"),
]
CORE_COLUMN_NAMES = [c for c, _ in CORE_COLUMNS]

# The 24 source columns the clean stage keeps, in output order.
CLEAN_SOURCE_COLUMNS = [
    "LMK_KEY",
    "POSTCODE",
    "LOCAL_AUTHORITY",
    "LOCAL_AUTHORITY_LABEL",
    "LODGEMENT_DATE",
    "CURRENT_ENERGY_RATING",
    "CURRENT_ENERGY_EFFICIENCY",
    "POTENTIAL_ENERGY_RATING",
    "POTENTIAL_ENERGY_EFFICIENCY",
    "ENERGY_CONSUMPTION_CURRENT",
    "CO2_EMISSIONS_CURRENT",
    "TOTAL_FLOOR_AREA",
    "PROPERTY_TYPE",
    "BUILT_FORM",
    "CONSTRUCTION_AGE_BAND",
    "MAIN_FUEL",
    "MAINS_GAS_FLAG",
    "TENURE",
    "TRANSACTION_TYPE",
    "NUMBER_HABITABLE_ROOMS",
    "NUMBER_HEATED_ROOMS",
    "FLOOR_HEIGHT",
    "MECHANICAL_VENTILATION",
    "MAIN_HEATING_CONTROLS",
]

# Columns the feature stage drops for high missingness.
FEATURE_DROP_COLUMNS = ["FLOOR_HEIGHT", "MAIN_HEATING_CONTROLS"]
# Minor-missingness text columns filled with 'Unknown'.
FILL_UNKNOWN_COLUMNS = ["CONSTRUCTION_AGE_BAND", "MAIN_FUEL", "BUILT_FORM"]
# Moderate-missingness columns that get a _MISSING flag and an imputed value.
IMPUTE_FLAG_COLUMNS = [
    "NUMBER_HABITABLE_ROOMS",
    "NUMBER_HEATED_ROOMS",
    "MAINS_GAS_FLAG",
    "MECHANICAL_VENTILATION",
    "TENURE",
]
UNKNOWN = "Unknown"

# Rating letter to band score; any other value has no score.
BAND_TO_SCORE = {"A": 7, "B": 6, "C": 5, "D": 4, "E": 3, "F": 2, "G": 1}
RATING_LETTERS = ["A", "B", "C", "D", "E", "F", "G"]

# Exact, case-sensitive main-fuel recode; unmatched and null become FUEL_DEFAULT.
FUEL_MAP = {
    "mains gas": "gas",
    "mains gas (not community)": "gas",
    "mains gas - this is for backwards compatibility only": "gas",
    "LPG": "lpg",
    "electricity": "electricity",
    "oil": "oil",
    "biomass": "biomass",
    "community heat": "community_heat",
}
FUEL_DEFAULT = "other"

# Exact, case-sensitive tenure recode; unmatched and null become TENURE_DEFAULT.
TENURE_MAP = {
    "owner-occupied": "Owner-occupied",
    "Owner-occupied": "Owner-occupied",
    "rental (private)": "Rented (private)",
    "rental": "Rented (private)",
    "rented (private)": "Rented (private)",
    "rented (social)": "Rented (social)",
    "social housing": "Rented (social)",
}
TENURE_DEFAULT = "Unknown"

# Age-band text rewrites applied after trimming (substring replacements).
AGE_BAND_REWRITES = [
    ("England and Wales: 2012 onwards", "England and Wales: 2012-2021"),
    ("England and Wales: 2007 onwards", "England and Wales: 2007-2011"),
]

# Policy calendar: label and inclusive year range, in chronological order.
POLICY_PERIODS = [
    ("Pre-GreenDeal", 2008, 2012),
    ("GreenDeal-ECO1", 2013, 2015),
    ("ECO2", 2016, 2018),
    ("MEES", 2019, 2020),
    ("Post-Strategy", 2021, 2025),
]
POLICY_ORDER = [label for label, _, _ in POLICY_PERIODS]
POLICY_OTHER = "Other"
POLICY_BASELINE = "Pre-GreenDeal"

# Alternative calendars used by the exploratory analyses: (label, lo, hi),
# None meaning an open end.
CALENDAR_A = [
    ("Pre-2013 (pre-ECO/Green Deal)", None, 2012),
    ("2013-2015 (Green Deal + ECO1)", 2013, 2015),
    ("2016-2017 (ECO2, pre-MEES)", 2016, 2017),
    ("2018-2019 (MEES intro)", 2018, 2019),
    ("2020+ (post-MEES & CED wave)", 2020, None),
]
CALENDAR_B = [
    ("Pre-GreenDeal (≤2012)", None, 2012),
    ("GreenDeal/ECO (2013–2015)", 2013, 2015),
    ("MEES era (2016–2019)", 2016, 2019),
    ("Post-Strategy (2020–2025)", 2020, None),
]
CALENDAR_C = [
    ("Pre-GreenDeal", 2008, 2012),
    ("GreenDeal-ECO1", 2013, 2014),
    ("ECO2", 2015, 2017),
    ("MEES", 2018, 2020),
    ("Post-Strategy", 2021, 2025),
]
CALENDAR_C_OTHER = "Other"
POST_CED_WAVE_FROM = 2020
MEES_FROM = 2018

# Fine age bands for the report charts, in order.
FINE_AGE_BANDS = [
    "Pre-1900",
    "1900-1929",
    "1930-1949",
    "1950-1966",
    "1967-1975",
    "1976-1982",
    "1983-1990",
    "1991-1995",
    "1996-2002",
    "2003-2006",
    "2007-2011",
    "2012-2021",
]

# Coarse age bands: label and inclusive year range used for bare years.
COARSE_AGE_BANDS = [
    ("Pre-1900", None, 1899),
    ("1900-1929", 1900, 1929),
    ("1930-1949", 1930, 1949),
    ("1950-1966", 1950, 1966),
    ("1967-1975", 1967, 1975),
    ("1976-1990", 1976, 1990),
    ("1991-2002", 1991, 2002),
    ("2003 onwards", 2003, None),
]
# Coarse band for each labelled range found after 'England and Wales'.
COARSE_LABEL_RULES = [
    ("before 1900", "Pre-1900"),
    ("1900-1929", "1900-1929"),
    ("1930-1949", "1930-1949"),
    ("1950-1966", "1950-1966"),
    ("1967-1975", "1967-1975"),
    ("1976-1982", "1976-1990"),
    ("1983-1990", "1976-1990"),
    ("1991-1995", "1991-2002"),
    ("1996-2002", "1991-2002"),
    ("2003-2006", "2003 onwards"),
    ("2007-2011", "2003 onwards"),
    ("2012-2021", "2003 onwards"),
    ("2022 onwards", "2003 onwards"),
]
AGE_SENTINELS = ["NO DATA!", "INVALID!", "Unknown", "nan"]

# Keyword fuel families, first hit wins, on lower-cased trimmed text.
FUEL_KEYWORDS = [
    (["gas"], "gas"),
    (["electric"], "electricity"),
    (["oil"], "oil"),
    (["lpg", "liquefied petroleum"], "lpg"),
    (["biomass", "wood", "pellet"], "biomass/wood"),
    (["heat pump"], "heat pump"),
    (["community", "district"], "community_heat"),
]
FUEL_KEYWORD_DEFAULT = "other/unknown"

# Validity rules (inclusive bounds).
BELOW_C_THRESHOLD = 69
CLEAN_RANGES = [
    ("TOTAL_FLOOR_AREA", 20, 1000),
    ("CO2_EMISSIONS_CURRENT", 0, 30),
]
SCORE_RANGES = [
    ("CURRENT_ENERGY_EFFICIENCY", 1, 100),
    ("POTENTIAL_ENERGY_EFFICIENCY", 1, 100),
]
STRICT_RANGES = [
    ("CURRENT_ENERGY_EFFICIENCY", 1, 100),
    ("POTENTIAL_ENERGY_EFFICIENCY", 1, 100),
    ("TOTAL_FLOOR_AREA", 20, 500),
    ("ENERGY_CONSUMPTION_CURRENT", 50, 5000),
    ("CO2_EMISSIONS_CURRENT", 0, 30),
    ("NUMBER_HABITABLE_ROOMS", 1, 20),
    ("NUMBER_HEATED_ROOMS", 1, 20),
    ("FLOOR_HEIGHT", 2, 4),
]
VALIDATION_YEAR_RANGE = (2008, 2025)
VALIDATION_RANGES = [
    ("CURRENT_ENERGY_EFFICIENCY", 1, 100),
    ("CO2_EMISSIONS_CURRENT", 0, 30),
    ("TOTAL_FLOOR_AREA", 20, 1000),
]
REQUIRED_FEATURE_COLUMNS = [
    c for c in CLEAN_SOURCE_COLUMNS if c not in FEATURE_DROP_COLUMNS
] + ["YEAR", "POLICY_PERIOD", "BELOW_C"]

# Numeric measures of the report correlation matrix.
CORRELATION_COLUMNS = [
    "CURRENT_ENERGY_EFFICIENCY",
    "POTENTIAL_ENERGY_EFFICIENCY",
    "ENERGY_CONSUMPTION_CURRENT",
    "CO2_EMISSIONS_CURRENT",
    "TOTAL_FLOOR_AREA",
    "EFFICIENCY_GAP",
    "EPC_BAND_SCORE",
    "NUMBER_HABITABLE_ROOMS",
    "NUMBER_HEATED_ROOMS",
    "LOG_FLOOR_AREA",
    "YEAR",
]

# Panel model: outcomes, categorical controls and numeric controls.
PANEL_OUTCOMES = ["CURRENT_ENERGY_EFFICIENCY", "CO2_EMISSIONS_CURRENT", "BELOW_C_INT"]
PANEL_CATEGORICALS = ["PROPERTY_TYPE", "AGE_BAND_STD", "TENURE_STD", "MAIN_FUEL_STD"]
PANEL_NUMERICS = ["LOG_FLOOR_AREA", "NEW_BUILD_SHARE"]
PANEL_ENTITY = "LOCAL_AUTHORITY"

# Pooled and mixed models of the exploratory analyses.
POOLED_CATEGORICALS = ["PROPERTY_TYPE", "TENURE_STD", "AGE_BAND_STD"]
POOLED_NUMERICS = ["NUMBER_HABITABLE_ROOMS", "TOTAL_FLOOR_AREA"]
POOLED_GROUP = "LOCAL_AUTHORITY_LABEL"

# Learners: categorical features, numeric feature and targets.
LEARN_CATEGORICALS = ["PROPERTY_TYPE", "AGE_BAND_STD", "TENURE_STD", "MAIN_FUEL_STD"]
LEARN_NUMERICS = ["LOG_FLOOR_AREA"]
LEARN_REGRESSION_TARGET = "CURRENT_ENERGY_EFFICIENCY"
LEARN_CLASS_TARGET = "BELOW_C"
SEED = 42

# Two authorities compared side by side in the report charts.
COMPARE_AUTHORITIES = ("Caldwater, City of", "Brackenmoor")
