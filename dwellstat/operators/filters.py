"""Row filters: the strict plausibility preset and sequential IQR trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.functions import recode as R

IQR_COLUMNS = ["CURRENT_ENERGY_EFFICIENCY", "TOTAL_FLOOR_AREA", "ENERGY_CONSUMPTION_CURRENT",
               "CO2_EMISSIONS_CURRENT"]


def strict_plausibility(df: DataFrame, rules=preset.STRICT_RANGES,
                        max_year: int | None = None) -> DataFrame:
    """Rows passing every stricter range rule whose column exists (nulls fail)."""
    cond = R.all_in_ranges(rules, df.columns)
    if max_year is not None:
        cond = cond & F.coalesce(F.col("YEAR") <= max_year, F.lit(False))
    return df.where(cond)


def iqr_bounds(df: DataFrame, column: str, k: float = 1.5) -> tuple[float, float] | None:
    """Exact quartile fences of a column's non-null values, or None when it has none."""
    q = df.agg(F.percentile(F.col(column).cast("double"), [0.25, 0.75]).alias("q")).first()["q"]
    if q is None or q[0] is None:
        return None
    q1, q3 = float(q[0]), float(q[1])
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def remove_iqr_outliers(df: DataFrame, columns: Sequence[str] = IQR_COLUMNS,
                        k: float = 1.5) -> DataFrame:
    """Drop rows outside the IQR fences, column by column, each on the previous survivors.

    Order matters: each column's quartiles are computed on the rows the
    earlier columns kept. A null value drops the row. Each step is one
    aggregate whose two fences enter the next filter as literals.
    """
    out = df
    for c in columns:
        b = iqr_bounds(out, c, k)
        if b is None:
            out = out.where(F.lit(False))
            continue
        out = out.where(R.in_range(c, F.lit(b[0]), F.lit(b[1])))
    return out


def select_existing(df: DataFrame, keep: Sequence[str] = (), drop: Sequence[str] = (),
                    rename: dict | None = None) -> DataFrame:
    """The listed columns that exist (in list order), minus dropped ones, then renamed."""
    cols = [c for c in keep if c in df.columns] if keep else list(df.columns)
    cols = [c for c in cols if c not in set(drop)]
    out = df.select(*cols)
    return out.withColumnsRenamed(rename) if rename else out


def select_numeric(df: DataFrame, include_boolean: bool = False) -> DataFrame:
    """Columns of numeric type (and booleans when asked)."""
    from pyspark.sql import types as T
    keep = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) or (include_boolean and isinstance(f.dataType, T.BooleanType))]
    return df.select(*keep)


def filter_membership(df: DataFrame, column: str, values: Sequence, exclude: bool = False) -> DataFrame:
    """Rows whose value is in the list (null fails), or with `exclude` not in it (null passes)."""
    c = F.col(column)
    if exclude:
        return df.where(c.isNull() | ~c.isin(list(values)))
    return df.where(c.isin(list(values)))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no null in any of the columns."""
    return df.na.drop(subset=list(columns))
