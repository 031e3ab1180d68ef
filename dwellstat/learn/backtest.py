"""Testing a model forwards in time: for each year, a fit on all earlier years and its errors in that year."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.models.moments import Design, Term, categorical, moment_table


def _ridge_of(n: float, s: np.ndarray, m: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Intercept and slopes of the ridge fit with the last regressor standardised, from a table's sums (outcome last).

    The slope of that regressor is returned for its own units; it is 0 if the regressor does not vary.
    """
    mean = s / n
    w = m - np.outer(s, mean)
    area = len(s) - 2
    spread = np.sqrt(max(w[area, area], 0) / n)
    scale = np.ones(len(s))
    scale[area] = 1 / spread if spread > 1e-9 * (1 + abs(mean[area])) else 0
    w *= np.outer(scale, scale)
    slopes = np.linalg.solve(w[:-1, :-1] + alpha * np.eye(area + 1), w[:-1, -1]) * scale[:-1]
    return float(mean[-1] - mean[:-1] @ slopes), slopes


def forward_ridge(rows: DataFrame, outcome: str, alpha: float = 1.0, year: str = "YEAR",
                  categoricals=tuple(preset.LEARN_CATEGORICALS), numeric: str = preset.LEARN_NUMERICS[0]) -> DataFrame:
    """(year, n_train, n_test, rmse, mae, bias) for every year but the first.

    One pass over the rows sums a moment matrix for each year. Adding these up gives the fit on all years before
    any other, so no year's rows are read again for fitting. A level that no earlier year has gets the slope 0.
    """
    rows = rows.where(F.col(year).isNotNull())
    terms = [categorical(rows, c, drop_baseline=False) for c in categoricals] + [Term(numeric)]
    table = moment_table(rows, Design(terms, [outcome]), year)
    order = np.argsort([int(g) for g in table.groups])
    n, s, m = (np.cumsum(x[order], axis=0) for x in (table.n, table.s, table.m))
    fits, shift = [], table.shift
    for i in range(1, len(order)):
        constant, slopes = _ridge_of(n[i - 1], s[i - 1], m[i - 1], alpha)
        constant += float(shift[-1] - slopes[-1] * shift[-2])
        levels, at = [], 0
        for term in terms[:-1]:
            levels.append({v: float(b) for v, b in zip(term.levels, slopes[at:])})
            at += len(term.levels)
        fits.append((int(table.groups[order[i]]), int(n[i - 1]), constant, float(slopes[-1]), levels))
    spark = rows.sparkSession
    sent = F.broadcast(spark.createDataFrame(fits, f"{year} int, n_train long, constant double, slope double, levels array<map<string,double>>"))
    effects = [F.coalesce(F.try_element_at(F.col("levels")[i], F.col(c)), F.lit(0.0)) for i, c in enumerate(categoricals)]
    error = sum(effects, F.col("constant")) + F.col("slope") * F.col(numeric) - F.col(outcome)
    return (rows.join(sent, year).select(year, "n_train", error.alias("e")).groupBy(year, "n_train")
            .agg(F.count("*").alias("n_test"), F.sqrt(F.avg(F.col("e") ** 2)).alias("rmse"), F.avg(F.abs("e")).alias("mae"), F.avg("e").alias("bias"))
            .orderBy(year))
