"""Column expressions for parsing, recoding and labelling certificate fields.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and push down like any other projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellstat import preset

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """A `yyyy-MM-dd` text as a date; anything else (other layouts, impossible days) is null."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_midnight(date: Column) -> Column:
    """The UTC midnight instant of a date, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * F.lit(86400))


def is_iso_date(c: str | Column) -> Column:
    return iso_date(c).isNotNull()


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def exact_recode(c: str | Column, mapping: dict, default=None) -> Column:
    """Exact-match recode through a literal map; null and unmatched give `default`."""
    looked_up = F.try_element_at(literal_map(mapping), col(c))
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def fuel_class(c: str | Column = "MAIN_FUEL", mapping: dict = preset.FUEL_MAP) -> Column:
    return exact_recode(c, mapping, preset.FUEL_DEFAULT)


def tenure_class(c: str | Column = "TENURE", mapping: dict = preset.TENURE_MAP) -> Column:
    return exact_recode(c, mapping, preset.TENURE_DEFAULT)


def band_score(c: str | Column = "CURRENT_ENERGY_RATING") -> Column:
    return exact_recode(c, preset.BAND_TO_SCORE).cast("int")


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def normalise_age_band(c: str | Column = "CONSTRUCTION_AGE_BAND",
                       rewrites: Sequence[tuple[str, str]] = preset.AGE_BAND_REWRITES) -> Column:
    out = strip_whitespace(c)
    for old, new in rewrites:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.coalesce(out, F.lit(preset.UNKNOWN))


def range_label(year: str | Column, ranges: Iterable[tuple[str, int | None, int | None]],
                default: str | None = None) -> Column:
    """Label a numeric year by inclusive ranges (None is an open end); first match wins."""
    y = F.floor(col(year).cast("double"))
    expr = None
    for label, lo, hi in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (y >= lo)
        if hi is not None:
            cond = cond & (y <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    out = expr.otherwise(F.lit(default)) if default is not None else expr
    return F.when(col(year).isNotNull() & ~F.isnan(col(year).cast("double")), out).otherwise(
        F.lit(default))


def policy_period(year: str | Column = "YEAR",
                  periods: Sequence[tuple[str, int, int]] = preset.POLICY_PERIODS,
                  other: str | None = preset.POLICY_OTHER) -> Column:
    """Policy period of a year; null, NaN and out-of-range years give `other`."""
    return range_label(year, periods, other)


def ordered_category(c: str | Column, levels: Sequence[str]) -> Column:
    """Keep values in the declared level list; anything else becomes null."""
    return F.when(col(c).isin(list(levels)), col(c))


def level_rank(c: str | Column, levels: Sequence[str]) -> Column:
    """1-based position of a value in a declared level list (0 when absent)."""
    return F.array_position(F.array(*[F.lit(v) for v in levels]), col(c))


def new_build_flag(c: str | Column = "TRANSACTION_TYPE") -> Column:
    """1 when the trimmed, lower-cased transaction type is 'new dwelling'; null counts as 0."""
    return F.lower(strip_whitespace(c)).eqNullSafe(F.lit("new dwelling")).cast("int")


def in_range(c: str | Column, lo, hi) -> Column:
    """Inclusive range test where null fails."""
    return F.coalesce(col(c).between(lo, hi), F.lit(False))


def all_in_ranges(rules: Iterable[tuple[str, float, float]], columns: Sequence[str]) -> Column:
    """Conjunction of inclusive range tests for the rule columns that exist."""
    cond = F.lit(True)
    for name, lo, hi in rules:
        if name in columns:
            cond = cond & in_range(name, lo, hi)
    return cond


def fine_age_group(c: str | Column = "AGE_BAND_STD", legacy: bool = False) -> Column:
    """Twelve report age bands by first matching substring, else 'Unknown'.

    `legacy=True` reproduces the older rule where any text holding '1900'
    counted as pre-1900.
    """
    c = col(c)
    pre = c.contains("before 1900") | F.lower(c).contains("pre")
    if legacy:
        pre = pre | c.contains("1900")
    expr = F.when(pre, F.lit("Pre-1900"))
    for band in preset.FINE_AGE_BANDS[1:-1]:
        expr = expr.when(c.contains(band), F.lit(band))
    expr = expr.when(c.contains("2012"), F.lit("2012-2021"))
    return F.coalesce(expr.otherwise(F.lit(preset.UNKNOWN)), F.lit(preset.UNKNOWN))


def coarse_age_group(c: str | Column = "CONSTRUCTION_AGE_BAND") -> Column:
    """Eight coarse age bands from labelled ranges or bare years.

    Sentinels give 'Unknown'; labelled text without a known range and any
    other text give 'Other'. A null is treated as the text 'nan'.
    """
    raw = F.coalesce(col(c), F.lit("nan"))
    labelled = None
    for needle, group in preset.COARSE_LABEL_RULES:
        cond = raw.contains(needle)
        labelled = F.when(cond, F.lit(group)) if labelled is None else labelled.when(cond, F.lit(group))
    labelled = labelled.otherwise(F.lit("Other"))
    year = F.when(raw.rlike(r"^\s*[+-]?[0-9]+\s*$"), strip_whitespace(raw).try_cast("int"))
    by_year = range_label(year, preset.COARSE_AGE_BANDS, "Other")
    return (F.when(raw.isin(preset.AGE_SENTINELS), F.lit(preset.UNKNOWN))
            .when(raw.contains("England and Wales"), labelled)
            .when(year.isNotNull(), by_year)
            .otherwise(F.lit("Other")))


def fuel_keyword_group(c: str | Column = "MAIN_FUEL") -> Column:
    """Broad fuel family from keywords on the lower-cased, trimmed text (null as 'nan')."""
    text = F.lower(strip_whitespace(F.coalesce(col(c), F.lit("nan"))))
    expr = None
    for needles, group in preset.FUEL_KEYWORDS:
        cond = F.lit(False)
        for n in needles:
            cond = cond | text.contains(n)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit(preset.FUEL_KEYWORD_DEFAULT))


def stable_hash_rank(seed: int, *cols: str | Column) -> Column:
    """A reproducible pseudo-random order key from a seed and row content.

    It depends only on the values, never on partitioning or task order.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.xxhash64(*parts)
