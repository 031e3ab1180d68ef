"""Panel models with one intercept for each of very many groups, such as dwellings, and errors clustered by larger units.

The intercepts are swept out instead of estimated: with z a row's design columns, n, s and c the count, sums and
means of its group, a cluster's cross-products of centred rows are sum(z z') - sum(s c' + c s' - n c c'). The first
sum is the ordinary moment table; the second needs one row of sums for each group. So no row is joined back to its
group, sums combine within each task, and only a k x k matrix per cluster reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.models import linear as L
from dwellstat.models.moments import Design, MomentTable, Term, categorical, design_source, moment_table, summed_by_group
from dwellstat.models.panel import control_terms, panel_rows, period_term

# A column whose variation within groups is below this share of its overall variation has none but rounding.
NO_VARIATION = 1e-10


def _shifted_columns(design: Design, shift: np.ndarray) -> list:
    """The design columns as expressions, in the order of the moment table."""
    columns = []
    for t in design.terms:
        columns += [F.col(t.column).cast("double")] if t.levels is None else [F.when(F.col(t.column) == F.lit(v), 1.0).otherwise(0.0) for v in t.levels]
    columns += [F.col(o).cast("double") for o in design.outcomes]
    return [c - F.lit(float(s)) if s else c for c, s in zip(columns, shift)]


def _group_corrections(width: int):
    """Partial sums of s c' + c s' - n c c' by cluster."""
    def run(batches):
        import pandas as pd
        sums: dict = {}
        for pdf in batches:
            for g, part in pdf.groupby("g"):
                n, s, c = part["n"].to_numpy(float), np.stack(part["s"]), np.stack(part["c"])
                cross = s.T @ c
                sums[g] = sums.get(g, 0) + cross + cross.T - (c * n[:, None]).T @ c
        yield pd.DataFrame([(g, 0, [0.0] * width, m.ravel().tolist()) for g, m in sums.items()], columns=["g", "n", "s", "m"])
    return run


def absorbed_table(rows: DataFrame, design: Design, absorb: Sequence[str], cluster: str) -> MomentTable:
    """Moments by cluster of the design columns, each centred on its mean within the groups of the `absorb` columns.

    A group may lie in several clusters. Rows with a null in any column involved are left out. `n` counts all
    rows, also those alone in their group, which add nothing to the moments.
    """
    rows = rows.na.drop(subset=[*dict.fromkeys([*design_source(design), *absorb, cluster])])
    table = moment_table(rows, design, cluster)
    width = len(table.names)
    columns = _shifted_columns(design, table.shift)
    keys = [F.col(c).alias(f"k{i}") for i, c in enumerate(absorb)]
    sums = (rows.select(*keys, F.col(cluster).cast("string").alias("g"), *[c.alias(f"z{i}") for i, c in enumerate(columns)])
            .groupBy(*[f"k{i}" for i in range(len(keys))], "g").agg(F.count("*").alias("n"), *[F.sum(f"z{i}").alias(f"z{i}") for i in range(width)]))
    if cluster in absorb:
        means = [F.col(f"z{i}") / F.col("n") for i in range(width)]
    else:
        group = Window.partitionBy(*[f"k{i}" for i in range(len(keys))])
        means = [F.sum(f"z{i}").over(group) / F.sum("n").over(group) for i in range(width)]
    parts = sums.select("g", "n", F.array(*[f"z{i}" for i in range(width)]).alias("s"), F.array(*means).alias("c"))
    swept = summed_by_group(parts.mapInPandas(_group_corrections(width), "g string, n bigint, s array<double>, m array<double>"), table.names, table.shift)
    centred = table.m - swept.m
    spread, overall = (np.diag(m.sum(axis=0)) for m in (centred, table.m))
    still = spread <= NO_VARIATION * overall
    centred[:, still, :] = 0.0
    centred[:, :, still] = 0.0
    return MomentTable(table.names, table.shift, table.groups, table.n, np.zeros_like(table.s), centred)


def _effects(table: MomentTable, columns: Sequence[int], outcome: int, wanted: dict[str, str]) -> list[tuple]:
    """(label, coef, se, lower_95, upper_95) of the wanted terms that the model keeps."""
    fit, _ = L.within_fit(table, columns, outcome)
    return [(wanted[r["term"]], r["coef"], r["se"], r["lower_95"], r["upper_95"]) for r in L.inference_rows(fit, None) if r["term"] in wanted]


def _complete_sets(rows: DataFrame, outcomes: Sequence[str]) -> list[tuple[DataFrame, list[str]]]:
    """Rows and outcomes to fit together: all of them if no outcome is ever missing, else each with its own rows."""
    gaps = rows.agg(*[F.count_if(F.col(o).isNull()).alias(o) for o in outcomes]).first()
    if not any(gaps):
        return [(rows, list(outcomes))]
    return [(rows.where(F.col(o).isNotNull()), [o]) for o in outcomes]


def group_policy_effects(features: DataFrame, group: str, cluster: str = preset.PANEL_ENTITY, outcomes: Sequence[str] = preset.PANEL_OUTCOMES) -> DataFrame:
    """(outcome, policy_period, coef, se, lower_95, upper_95, n_groups): period effects within the same `group`.

    Only groups with rows that differ say anything about a period, so a changing mix of groups has no part in the
    effects. `n_groups` counts groups with at least two model rows. Errors are clustered by `cluster`.
    """
    out = []
    for rows, together in _complete_sets(panel_rows(features).where(F.col(group).isNotNull()), outcomes):
        lead = period_term(rows)
        design = Design([lead, *control_terms(rows)], together)
        table = absorbed_table(rows, design, [group], cluster)
        if not table.total_n:
            continue
        repeated = rows.groupBy(group).count().where("count > 1").count()
        wanted = dict(zip(lead.names, lead.levels))
        out += [(o, *figures, repeated) for i, o in enumerate(together) for figures in _effects(table, range(design.k), design.k + i, wanted)]
    return features.sparkSession.createDataFrame(
        out, "outcome string, policy_period string, coef double, se double, lower_95 double, upper_95 double, n_groups bigint")


SUBGROUPS = {"gas": "HAS_MAINS_GAS", "non_gas": "NOT HAS_MAINS_GAS"}
TREATED, COMPARED = "Rented (private)", "Owner-occupied"
LAST_YEAR_BEFORE = 2017
CONTROLS = ["PROPERTY_TYPE", "AGE_BAND_STD", "MAIN_FUEL_STD"]


def tenure_gap_changes(features: DataFrame, subgroups: dict[str, str] = SUBGROUPS, outcomes: Sequence[str] = preset.PANEL_OUTCOMES,
                       last_year_before: int = LAST_YEAR_BEFORE) -> DataFrame:
    """(subgroup, outcome, term, coef, se, lower_95, upper_95): how the gap between rented and owned homes changed.

    Differences in differences, with one intercept for each authority and year. A term named by a year is the gap's
    change since `last_year_before`; 'after', from a fit of its own, is the change over all later years together.
    """
    treated = F.col("TENURE_STD") == TREATED
    model = (panel_rows(features, require_period=False).where(F.col("TENURE_STD").isin(TREATED, COMPARED))
             .withColumns({"TREATED": treated.cast("int"), "TREATED_YEAR": F.when(treated, F.col("YEAR")).otherwise(last_year_before),
                           "TREATED_AFTER": (treated & (F.col("YEAR") > last_year_before)).cast("int")}))
    out = []
    for name, condition in subgroups.items():
        for rows, together in _complete_sets(model.where(condition), outcomes):
            years = Term("TREATED_YEAR", sorted(r[0] for r in rows.select("TREATED_YEAR").distinct().collect() if r[0] != last_year_before), last_year_before)
            design = Design([Term("TREATED"), Term("TREATED_AFTER"), years, *[categorical(rows, c) for c in CONTROLS], Term("LOG_FLOOR_AREA")], together)
            table = absorbed_table(rows, design, [preset.PANEL_ENTITY, "YEAR"], preset.PANEL_ENTITY)
            if not table.total_n:
                continue
            controls = range(2 + len(years.levels), design.k)
            by_year = [0, *range(2, 2 + len(years.levels)), *controls]
            for i, o in enumerate(together):
                effects = _effects(table, by_year, design.k + i, {n: str(y) for n, y in zip(years.names, years.levels)})
                effects += _effects(table, [0, 1, *controls], design.k + i, {"TREATED_AFTER": "after"})
                out += [(name, o, *figures) for figures in effects]
    return features.sparkSession.createDataFrame(
        out, "subgroup string, outcome string, term string, coef double, se double, lower_95 double, upper_95 double")
