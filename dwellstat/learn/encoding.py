"""Feature encoding for the learners: one indicator slot per category level and a scaled log area.

The encoder is an ordinary Spark ML pipeline (string indexing in text order,
one-hot coding that keeps every seen level and maps unseen levels to all
zeros, a SQL scaling step and a vector assembler), so it is saved and
reloaded together with the learners. The mean and population standard
deviation of the numeric feature are aggregated on the fitting rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellstat import preset
from dwellstat.models.moments import Design, Term, categorical

FEATURES = "features"


@dataclass
class Encoding:
    categoricals: list[str]
    levels: dict
    numeric: str
    mean: float
    sd: float

    def slots(self) -> list[tuple[int, str, str | None, float | None, float | None]]:
        out = []
        for c in self.categoricals:
            for v in self.levels[c]:
                out.append((len(out), c, v, None, None))
        out.append((len(out), self.numeric, None, self.mean, self.sd))
        return out

    def slot_names(self) -> list[str]:
        return [f"{s}={lv}" if lv is not None else s for _, s, lv, _, _ in self.slots()]

    def scaled_column(self) -> str:
        return f"{self.numeric}__z"

    def with_scaled(self, df: DataFrame) -> DataFrame:
        sd = self.sd if self.sd else 1.0
        return df.withColumn(self.scaled_column(), (F.col(self.numeric) - F.lit(self.mean)) / F.lit(sd))

    def design(self, outcome: str) -> Design:
        terms = [Term(c, list(self.levels[c]), None) for c in self.categoricals]
        terms.append(Term(self.scaled_column()))
        return Design(terms, [outcome])


def fit_encoding(rows: DataFrame, categoricals: Sequence[str] = preset.LEARN_CATEGORICALS,
                 numeric: str = preset.LEARN_NUMERICS[0]) -> Encoding:
    levels = {c: categorical(rows, c, drop_baseline=False).levels for c in categoricals}
    st = rows.agg(F.avg(numeric).alias("m"), F.stddev_pop(numeric).alias("s")).first()
    return Encoding(list(categoricals), levels, numeric, float(st["m"]), float(st["s"] or 0.0))


def encoding_table(enc: Encoding, spark) -> DataFrame:
    return spark.createDataFrame(enc.slots(), "slot int, source string, level string, mean double, sd double")


def encoder_pipeline(enc: Encoding) -> Pipeline:
    """An unfitted pipeline turning the source columns into the `features` vector."""
    stages = []
    ohe_in, ohe_out = [], []
    for c in enc.categoricals:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", stringOrderType="alphabetAsc",
                                    handleInvalid="keep"))
        ohe_in.append(f"{c}__idx")
        ohe_out.append(f"{c}__vec")
    stages.append(OneHotEncoder(inputCols=ohe_in, outputCols=ohe_out, dropLast=True))
    sd = enc.sd if enc.sd else 1.0
    stages.append(SQLTransformer(statement=(
        f"SELECT *, ({enc.numeric} - {enc.mean!r}) / {sd!r} AS {enc.scaled_column()} FROM __THIS__")))
    stages.append(VectorAssembler(inputCols=ohe_out + [enc.scaled_column()], outputCol=FEATURES,
                                  handleInvalid="keep"))
    return Pipeline(stages=stages)


def fit_encoder(enc: Encoding, rows: DataFrame) -> PipelineModel:
    """The pipeline for the levels of `enc`, which are those of the rows: a short table with each level is enough to fit it."""
    size = max([len(v) for v in enc.levels.values()] + [1])
    table = [(*[enc.levels[c][min(i, len(enc.levels[c]) - 1)] for c in enc.categoricals], 0.0) for i in range(size)]
    return encoder_pipeline(enc).fit(rows.sparkSession.createDataFrame(table, rows.select(*enc.categoricals, F.lit(0.0).alias(enc.numeric)).schema))
