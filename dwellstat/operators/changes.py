"""What lies behind a change in a mean between periods: better values of comparable rows, or another mix of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.functions import recode as R
from dwellstat.operators.lookups import join_small

ALL = "(all)"


def change_decomposition(features: DataFrame, kinds: Sequence[str] = ("PROPERTY_TYPE", "AGE_BAND_STD", "TENURE_STD", "MAIN_FUEL_STD"),
                         group: str = "LOCAL_AUTHORITY_LABEL", value: str = "CURRENT_ENERGY_EFFICIENCY") -> DataFrame:
    """Split each group's change in the mean of `value`, from one policy period present to the next, into three parts.

    `within` is the change at an average mix, over the kinds of rows found in both periods; `mix` the change in their
    shares, at average values; `unmatched` comes from kinds found in one period only. Together they give `change`. A
    kind is a combination of the `kinds` columns, null being a value. The group '(all)' holds all rows.
    """
    rows = features.where(F.col("POLICY_PERIOD").isNotNull() & F.col(value).isNotNull())
    cells = (rows.groupBy(F.col(group).alias("grp"), F.col("POLICY_PERIOD").alias("period"), *kinds)
             .agg(F.count("*").alias("n"), F.sum(value).alias("total")))
    cells = cells.withColumn("grp", F.explode(F.array("grp", F.lit(ALL)))).groupBy("grp", "period", *kinds).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    order = Window.partitionBy("grp").orderBy(R.level_rank("period", preset.POLICY_ORDER))
    periods = cells.groupBy("grp", "period").agg(F.sum("n").alias("all_n"), (F.sum("total") / F.sum("n")).alias("mean"))
    periods = periods.select("*", F.lag("period").over(order).alias("before"), F.lead("period").over(order).alias("after"))

    # Every cell takes part twice: as the later side of its own period's comparison and as the earlier side of the next.
    side = lambda to, later: F.struct(F.col(to).alias("to"), F.lit(later).alias("later"))
    sides = join_small(cells, periods, ["grp", "period"], "inner").withColumn("side", F.explode(F.array(
        F.when(F.col("before").isNotNull(), side("period", True)), F.when(F.col("after").isNotNull(), side("after", False))))).where("side is not null")
    pick = lambda c, later: F.max(F.when(F.col("side.later") == later, c))
    kind = (sides.groupBy("grp", F.col("side.to").alias("to"), *kinds)
            .agg(*[pick(c, later).alias(f"{name}{int(later)}") for later in (False, True)
                   for name, c in (("s", F.col("n") / F.col("all_n")), ("m", F.col("total") / F.col("n")))]))
    earlier = periods.select("grp", F.col("after").alias("to"), F.col("period").alias("from"), F.col("all_n").alias("n_from"), F.col("mean").alias("mean_from"))
    pairs = periods.where("before is not null").select("grp", F.col("period").alias("to"), F.col("all_n").alias("n_to"), F.col("mean").alias("mean_to")).join(earlier, ["grp", "to"])
    middle = (F.col("mean_from") + F.col("mean_to")) / 2
    both = F.col("s0").isNotNull() & F.col("s1").isNotNull()
    part = lambda condition, c: F.sum(F.when(condition, c).otherwise(0.0))
    alone = F.coalesce(F.col("s1") * (F.col("m1") - middle), -F.col("s0") * (F.col("m0") - middle))
    return (join_small(kind, pairs, ["grp", "to"], "inner").groupBy("grp", "from", "to", "n_from", "n_to", "mean_from", "mean_to")
            .agg(part(both, (F.col("s0") + F.col("s1")) / 2 * (F.col("m1") - F.col("m0"))).alias("within"),
                 part(both, (F.col("s1") - F.col("s0")) * ((F.col("m0") + F.col("m1")) / 2 - middle)).alias("mix"), part(~both, alone).alias("unmatched"))
            .select(F.col("grp").alias(group), F.col("from").alias("from_period"), F.col("to").alias("to_period"), "n_from", "n_to",
                    (F.col("mean_to") - F.col("mean_from")).alias("change"), "within", "mix", "unmatched"))
