"""Design matrices and the grouped moment table behind every linear model.

A model is described by column lists: categorical terms (treatment-coded
against a baseline level) and numeric terms. The indicator columns are
built as Spark expressions. The moment table holds, per group g, the count
n_g, the column sums s_g and the cross-product matrix S_g = sum z z' of the
regressors followed by the outcomes. Executors compute partial tables per
partition with NumPy inside `mapInPandas` (Arrow batches), and one shuffle
sums them by group and matrix position. Only a k x k matrix per group
reaches the driver, never rows; least squares, fixed effects, clustered and
bootstrap inference and mixed models are then solved on those matrices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat.operators.lookups import small_values

MAX_LEVELS = 5_000


@dataclass
class Term:
    """One model term: a numeric column, or a categorical column with its kept levels."""

    column: str
    levels: list | None = None
    baseline: object = None

    @property
    def names(self) -> list[str]:
        if self.levels is None:
            return [self.column]
        return [f"{self.column}={v}" for v in self.levels]


@dataclass
class Design:
    terms: list[Term]
    outcomes: list[str]
    names: list[str] = field(default_factory=list)

    def __post_init__(self):
        self.names = [n for t in self.terms for n in t.names]

    @property
    def k(self) -> int:
        return len(self.names)


def categorical(df: DataFrame, column: str, baseline=None, drop_baseline: bool = True) -> Term:
    """Treatment coding: levels in sorted order; the baseline (default: first level) is left out."""
    levels = small_values(df, column, MAX_LEVELS)
    if levels is None:
        raise ValueError(f"{column} has more than {MAX_LEVELS} levels; not a categorical term")
    if baseline is None and levels:
        baseline = levels[0]
    kept = [v for v in levels if not (drop_baseline and v == baseline)]
    return Term(column, kept, baseline)


def design_source(design: Design) -> list[str]:
    """Source columns a design reads: every term column, then the outcomes."""
    cols = []
    for c in [t.column for t in design.terms] + list(design.outcomes):
        if c not in cols:
            cols.append(c)
    return cols


def encoder(design: Design, source: list[str]):
    """A NumPy function turning a pandas batch of source columns into design columns.

    Indicators are built in the task (one comparison per kept level), so the
    Spark plan stays a plain projection of the source columns.
    """
    plan = []
    for t in design.terms:
        i = source.index(t.column)
        plan.append((i, None if t.levels is None else np.array(t.levels, dtype=object)))
    outs = [source.index(y) for y in design.outcomes]

    def encode(pdf) -> np.ndarray:
        parts = []
        for i, levels in plan:
            col = pdf.iloc[:, i]
            if levels is None:
                parts.append(col.to_numpy(dtype=np.float64)[:, None])
            else:
                vals = col.to_numpy(dtype=object)
                parts.append((vals[:, None] == levels[None, :]).astype(np.float64))
        for i in outs:
            parts.append(pdf.iloc[:, i].to_numpy(dtype=np.float64)[:, None])
        return np.concatenate(parts, axis=1) if parts else np.zeros((len(pdf), 0))
    return encode


def design_frame(df: DataFrame, design: Design, group: str | None) -> DataFrame:
    """Group key and source columns of the rows complete in every design column."""
    source = design_source(design)
    key = (F.col(group).cast("string") if group else F.lit("")).alias("__g")
    rows = df.where(F.col(group).isNotNull()) if group else df
    return rows.na.drop(subset=source).select(key, *[F.col(c) for c in source])


def _partial_moments(encode, width: int, shift: np.ndarray):
    def run(batches):
        import pandas as pd
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            z = encode(pdf.iloc[:, 1:]) - shift
            keys = pdf.iloc[:, 0].astype(str).to_numpy()
            uniq, inv = np.unique(keys, return_inverse=True)
            for gi, g in enumerate(uniq):
                zz = z[inv == gi]
                n0, s0, m0 = acc.get(g, (0, np.zeros(width), np.zeros((width, width))))
                acc[g] = (n0 + len(zz), s0 + zz.sum(axis=0), m0 + zz.T @ zz)
        rows = [(g, int(n), s.tolist(), m.ravel().tolist()) for g, (n, s, m) in acc.items()]
        yield pd.DataFrame(rows, columns=["g", "n", "s", "m"])
    return run


@dataclass
class MomentTable:
    """Per-group count, sums and cross-products of shifted design columns."""

    names: list[str]
    shift: np.ndarray
    groups: list[str]
    n: np.ndarray
    s: np.ndarray
    m: np.ndarray

    @property
    def total_n(self) -> int:
        return int(self.n.sum())


def moment_table(df: DataFrame, design: Design, group: str | None = None) -> MomentTable:
    """Grouped moments of the design columns (regressors, then outcomes) of complete rows.

    Numeric columns are shifted by their global means (indicators by zero)
    before cross-products are formed, which keeps them well conditioned;
    every result is exact whatever the shift.
    """
    source = design_source(design)
    z = design_frame(df, design, group)
    encode = encoder(design, source)
    names = design.names + list(design.outcomes)
    width = len(names)
    numeric = sorted(set([t.column for t in design.terms if t.levels is None] + list(design.outcomes)))
    means = z.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]).first() if numeric else {}
    shift = []
    for t in design.terms:
        shift += [float(means[t.column] or 0.0)] if t.levels is None else [0.0] * len(t.levels)
    shift += [float(means[y] or 0.0) for y in design.outcomes]
    shift = np.array(shift)
    schema = "g string, n bigint, s array<double>, m array<double>"
    part = z.mapInPandas(_partial_moments(encode, width, shift), schema)
    return summed_by_group(part, names, shift)


def summed_by_group(part: DataFrame, names: list[str], shift: np.ndarray) -> MomentTable:
    """Add up partial moments (g, n, s, m) by group and position, and bring the sums to the driver."""
    width = len(names)
    summed = (part.select("g", F.posexplode(F.concat("s", "m")).alias("pos", "v"))
              .groupBy("g", "pos").agg(F.sum("v").alias("v")))
    counts = part.groupBy("g").agg(F.sum("n").alias("n")).collect()
    groups = sorted(r["g"] for r in counts)
    gi = {g: i for i, g in enumerate(groups)}
    n = np.zeros(len(groups))
    for r in counts:
        n[gi[r["g"]]] = r["n"]
    flat = np.zeros((len(groups), width + width * width))
    for r in summed.collect():
        flat[gi[r["g"]], r["pos"]] = r["v"]
    return MomentTable(names, shift, groups, n, flat[:, :width],
                       flat[:, width:].reshape(len(groups), width, width))


def within(mt: MomentTable) -> np.ndarray:
    """Group-centred cross-products W_g = S_g - s_g s_g' / n_g, one matrix per group."""
    outer = np.einsum("gi,gj->gij", mt.s, mt.s) / mt.n[:, None, None]
    return mt.m - outer


def pooled(mt: MomentTable) -> tuple[float, np.ndarray, np.ndarray]:
    """Total count, sums and cross-products over all groups (still shifted)."""
    return mt.n.sum(), mt.s.sum(axis=0), mt.m.sum(axis=0)


def independent_columns(w: np.ndarray, candidates: Sequence[int], tol: float = 1e-9) -> list[int]:
    """Columns kept in order: each must have variance not explained by the earlier kept ones.

    Columns are scaled to unit variance first, so a rare level counts as much as a large measure.
    """
    scale = np.sqrt(np.clip(np.diag(w), 0, None))
    w = w / np.outer(np.where(scale > 0, scale, 1), np.where(scale > 0, scale, 1))
    kept: list[int] = []
    for j in candidates:
        d = w[j, j]
        if d <= 0:
            continue
        if kept:
            a = w[np.ix_(kept, kept)]
            b = w[kept, j]
            resid = d - b @ np.linalg.solve(a, b)
        else:
            resid = d
        if resid > tol * d:
            kept.append(j)
    return kept


def add_intercept_moments(mt: MomentTable) -> MomentTable:
    """The same table with a leading constant column (value 1, never shifted)."""
    g, w = mt.s.shape
    s = np.concatenate([mt.n[:, None], mt.s], axis=1)
    m = np.zeros((g, w + 1, w + 1))
    m[:, 0, 0] = mt.n
    m[:, 0, 1:] = mt.s
    m[:, 1:, 0] = mt.s
    m[:, 1:, 1:] = mt.m
    return MomentTable(["Intercept"] + mt.names, np.concatenate([[0.0], mt.shift]), mt.groups,
                       mt.n, s, m)
