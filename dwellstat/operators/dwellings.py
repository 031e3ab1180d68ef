"""Dwellings behind the certificates: linking certificates to dwellings, the standing stock and its potential.

Rows are first reduced to one per dwelling and year, or one per reference, with aggregates that combine within
each task, so a reference that very many rows share is never collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.operators.components import connected_components
from dwellstat.plans.workspace import run_dir

DWELLING = "BUILDING_REFERENCE_NUMBER"
ALL, NONE = "(all)", "(none)"


def link_dwellings(certificates: DataFrame, key: str = "LMK_KEY", references: Sequence[str] = (DWELLING, "UPRN")) -> DataFrame:
    """(key, dwelling_id, n_certificates): certificates that share a reference, directly or through others, are one dwelling.

    Only the references form the graph: a certificate links the ones it carries, on any of its rows. Missing and
    blank references link nothing; values of different columns are never equal. `dwelling_id` is the dwelling's
    least key. A certificate without references is a dwelling of its own.
    """
    named = [F.when(F.col(c).cast("string").rlike(r"\S"), F.concat(F.lit(f"{i}:"), F.col(c).cast("string"))) for i, c in enumerate(references)]
    rows = certificates.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.array_compact(F.array(*named)).alias("refs")).distinct()
    rows = rows.withColumn("first", F.array_min("refs"))
    held = rows.groupBy("key").agg(F.min("first").alias("least"), F.max("first").alias("most"))
    on_rows = rows.select(F.explode("refs").alias("a"), F.col("first").alias("b"))
    across_rows = rows.join(held.where("least != most"), "key").select(F.col("first").alias("a"), F.col("least").alias("b"))
    path = run_dir(certificates.sparkSession, "dwelling-links")
    on_rows.unionAll(across_rows).where("a != b").distinct().write.parquet(path)
    links = certificates.sparkSession.read.schema("a string, b string").parquet(path)
    roots = connected_components(links).withColumnRenamed("node", "least")

    own = F.coalesce("root", "least")
    per_reference = (held.where("least is not null").groupBy("least").agg(F.min("key").alias("dwelling_id"), F.count("*").alias("n"))
                     .join(roots, "least", "left").select("least", own.alias("root"), "dwelling_id", "n"))
    dwellings = per_reference.groupBy("root").agg(F.min("dwelling_id").alias("dwelling_id"), F.sum("n").alias("n_certificates"))
    of_reference = per_reference.select("least", "root").join(dwellings, "root").drop("root")
    linked = held.where("least is not null").join(of_reference, "least").select("key", "dwelling_id", "n_certificates")
    alone = held.where("least is null").select("key", F.col("key").alias("dwelling_id"), F.lit(1).cast("long"))
    return linked.unionAll(alone).withColumnRenamed("key", key)


def assessed(clean: DataFrame, dwelling: str = DWELLING) -> DataFrame:
    """Clean rows that place a dwelling at a date with a score from 1 to 100."""
    return clean.where(F.col(dwelling).isNotNull() & F.col("LODGEMENT_DATE").isNotNull() & F.col("CURRENT_ENERGY_EFFICIENCY").between(1, 100))


def _latest(*columns: str) -> Column:
    """The latest row of a group with some more columns; equal dates go to the greatest key, score and authority."""
    return F.max(F.struct("LODGEMENT_DATE", "LMK_KEY", "CURRENT_ENERGY_EFFICIENCY", "LOCAL_AUTHORITY_LABEL", *columns)).alias("row")


def stock_by_year(clean: DataFrame, first_year: int, last_year: int, dwelling: str = DWELLING) -> DataFrame:
    """Per authority and year: dwellings standing at the year's end by their latest certificate, with mean score and share below C.

    A certificate stands from its year until the dwelling's next one. Only the changes that it makes at both
    ends are summed and then accumulated over the years, so rows are not repeated for every year they stand.
    """
    yearly = (assessed(clean, dwelling).where(F.col("YEAR") <= last_year).groupBy(dwelling, "YEAR").agg(_latest())
              .select("YEAR", "row.*", F.lead("YEAR").over(Window.partitionBy(dwelling).orderBy("YEAR")).alias("until")))
    score, label = F.col("CURRENT_ENERGY_EFFICIENCY"), "LOCAL_AUTHORITY_LABEL"
    change = lambda year, sign, lodged: F.struct(F.greatest(year, F.lit(first_year)).alias("YEAR"), F.lit(sign).alias("sign"), lodged.alias("lodged"))
    ends = F.array(change(F.col("YEAR"), 1, F.col("YEAR") >= first_year), F.when(F.col("until").isNotNull(), change(F.col("until"), -1, F.lit(False))))
    changes = (yearly.select(label, score.alias("score"), F.explode(F.array_compact(ends)).alias("c")).groupBy(label, "c.YEAR")
               .agg(F.sum("c.sign").alias("n"), F.count_if("c.lodged").alias("n_lodged"), F.sum(F.col("c.sign") * F.col("score")).alias("total"),
                    F.sum(F.when(F.col("score") < preset.BELOW_C_THRESHOLD, F.col("c.sign")).otherwise(0)).alias("below")))
    years = changes.select(label).distinct().withColumn("YEAR", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
    so_far = Window.partitionBy(label).orderBy("YEAR")
    summed = years.join(changes, [label, "YEAR"], "left").na.fill(0).select(
        label, "YEAR", "n_lodged", *[F.sum(c).over(so_far).alias(c) for c in ("n", "total", "below")])
    return summed.where("n > 0").select(label, "YEAR", F.col("n").alias("n_dwellings"), "n_lodged",
                                        (F.col("total") / F.col("n")).alias("mean_epc"), (F.col("below") / F.col("n")).alias("below_c_share"))


def standing_rows(clean: DataFrame, year: int, columns: Sequence[str], dwelling: str = DWELLING) -> DataFrame:
    """Each dwelling's latest row lodged up to the end of `year`, cut to the named columns."""
    rows = assessed(clean, dwelling).where(F.col("YEAR") <= year)
    return rows.groupBy(dwelling).agg(_latest(*columns)).select("row.*")


def retrofit_potential(standing: DataFrame, groups: Sequence[str] = ("LOCAL_AUTHORITY_LABEL", "PROPERTY_TYPE", "AGE_BAND_STD")) -> DataFrame:
    """Dwellings, those below band C, those of them that could reach it, and the mean gap, for every combination of the groups.

    A column that a row sums over reads '(all)', a missing value '(none)'. The totals are summed from the finest
    groups, not from the rows.
    """
    below = F.col("CURRENT_ENERGY_EFFICIENCY") < preset.BELOW_C_THRESHOLD
    finest = (standing.select(*[F.coalesce(F.col(g), F.lit(NONE)).alias(g) for g in groups], below.alias("below"), "POTENTIAL_ENERGY_EFFICIENCY", "EFFICIENCY_GAP")
              .groupBy(*groups).agg(F.count("*").alias("n"), F.count_if("below").alias("b"), F.sum("EFFICIENCY_GAP").alias("gap"), F.count("EFFICIENCY_GAP").alias("gaps"),
                                    F.count_if(F.col("below") & (F.col("POTENTIAL_ENERGY_EFFICIENCY") >= preset.BELOW_C_THRESHOLD)).alias("c")))
    return (finest.cube(*groups).agg(*[F.grouping(g).alias(f"all_{g}") for g in groups], F.sum("n").alias("n_dwellings"), F.sum("b").alias("n_below_c"),
                                     F.sum("c").alias("n_can_reach_c"), (F.sum("gap") / F.sum("gaps")).alias("mean_gap"))
            .where("n_dwellings > 0")
            .select(*[F.when(F.col(f"all_{g}") == 1, ALL).otherwise(F.col(g)).alias(g) for g in groups], "n_dwellings", "n_below_c", "n_can_reach_c", "mean_gap"))


def time_to_score(clean: DataFrame, score: float = preset.BELOW_C_THRESHOLD, dwelling: str = DWELLING) -> DataFrame:
    """(TENURE_STD, days, n_at_risk, n_upgraded, below_share): how long dwellings found below a score stay below it.

    A dwelling enters on its first date below the score and leaves on its first later date at or above it; one that
    is never found there counts as below up to its last date and as unknown afterwards (the Kaplan-Meier estimate).
    Its tenure is that of the entry; '(all)' holds every dwelling.
    """
    below = F.col("CURRENT_ENERGY_EFFICIENCY") < score
    # One row for each dwelling and date bounds what the window below holds for a dwelling, however many rows share it.
    dates = (assessed(clean, dwelling).groupBy(dwelling, F.unix_seconds("LODGEMENT_DATE").alias("at"))
             .agg(F.min(F.when(below, F.col("TENURE_STD"))).alias("tenure"), F.max(below).alias("below"), F.max(~below).alias("above"))
             .withColumn("entry", F.min(F.when(F.col("below"), F.col("at"))).over(Window.partitionBy(dwelling))))
    upgraded = F.min(F.when(F.col("above") & (F.col("at") > F.col("entry")), F.col("at")))
    spells = (dates.where("at >= entry").groupBy(dwelling, "entry")
              .agg(upgraded.alias("upgraded"), F.max("at").alias("last"), F.max(F.when(F.col("at") == F.col("entry"), F.col("tenure"))).alias("tenure")))
    days = ((F.coalesce("upgraded", "last") - F.col("entry")) / 86400).cast("int")
    counts = (spells.groupBy("tenure", days.alias("days")).agg(F.count("upgraded").alias("n_upgraded"), F.count("*").alias("n"))
              .select(F.explode(F.array("tenure", F.lit(ALL))).alias("TENURE_STD"), "days", "n_upgraded", "n")
              .groupBy("TENURE_STD", "days").agg(F.sum("n_upgraded").alias("n_upgraded"), F.sum("n").alias("n")))
    tenure = Window.partitionBy("TENURE_STD")
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(tenure.orderBy(F.desc("days")))).where("n_upgraded > 0")
    staying = F.product(1 - F.col("n_upgraded") / F.col("n_at_risk")).over(tenure.orderBy("days"))
    return at_risk.select("TENURE_STD", "days", "n_at_risk", "n_upgraded", staying.alias("below_share"))
