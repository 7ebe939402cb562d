"""Training-set statistics: exact and approximate medians, population
standardisation and label encoding, plus ``pyspark.ml`` stages that apply
them.

Exact medians avoid holding a column in memory: an approximate quantile
pass brackets the middle ranks, a second pass counts the values below the
bracket and aggregates the (few) distinct values inside it, and the middle
order statistics are read off a running count over those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BRACKET_ACCURACY = 10000


def long_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, value) pairs of non-null, non-NaN values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                for c in columns]))
    return (table.select(pairs.alias("x")).select("x.feature", "x.value")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def exact_medians(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, median): mean of the two middle values for an even count;
    0 for a feature without values."""
    spark = table.sparkSession
    long = long_values(table, columns)
    half = 3.0 / BRACKET_ACCURACY
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [max(0.0, 0.5 - half), min(1.0, 0.5 + half)], BRACKET_ACCURACY).alias("b"))
    stats = stats.select("feature", "n", F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"),
                         F.floor((F.col("n") + 1) / 2).alias("k1"), F.ceil((F.col("n") + 1) / 2).alias("k2"))
    j = long.join(F.broadcast(stats), "feature")  # one row per feature
    below = j.groupBy("feature").agg(F.count_if(F.col("value") < F.col("lo")).alias("below"))
    inside = (j.where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi")))
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    inside = (inside.join(below, "feature").join(F.broadcast(stats.select("feature", "k1", "k2")), "feature")
              .withColumn("before", F.col("below") + F.coalesce(F.sum("c").over(w), F.lit(0))))
    hit = lambda k: (F.col("before") < F.col(k)) & (F.col(k) <= F.col("before") + F.col("c"))
    picked = inside.groupBy("feature").agg(
        F.max(F.when(hit("k1"), F.col("value"))).alias("v1"),
        F.max(F.when(hit("k2"), F.col("value"))).alias("v2"))
    med = picked.select("feature", ((F.col("v1") + F.col("v2")) / 2).alias("median"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _i int")
    out = names.join(med, "feature", "left")
    # A bracket that missed the middle ranks (outside the quantile guarantee)
    # falls back to an exact percentile for that feature only.
    missing = out.where(F.col("median").isNull()).join(stats.select("feature", "n"), "feature") \
        .where(F.col("n") > 0).select("feature")
    fallback = (long.join(missing, "feature", "left_semi").groupBy("feature")
                .agg(F.median("value").alias("_fb")))
    return (out.join(fallback, "feature", "left")
            .select("feature", F.coalesce("median", "_fb", F.lit(0.0)).alias("median"), "_i")
            .orderBy("_i").drop("_i"))


def approx_medians(table: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """(feature, value): an actual value whose rank is within n / accuracy
    of the middle; 0 for a feature without values."""
    spark = table.sparkSession
    stats = long_values(table, columns).groupBy("feature").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("value"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _i int")
    return (names.join(stats, "feature", "left")
            .select("feature", F.coalesce("value", F.lit(0.0)).alias("value"), "_i").orderBy("_i").drop("_i"))


def fill_columns(table: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Replace null or NaN with the feature's median; other values unchanged."""
    cols = []
    for c in table.columns:
        if c in medians:
            v = F.col(c).cast("double")
            cols.append(F.when(v.isNull() | F.isnan(v), F.lit(float(medians[c]))).otherwise(v).alias(c))
        else:
            cols.append(F.col(c))
    return table.select(*cols)


def population_scaling(filled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, mean, scale): population standard deviation, 1 if it is 0."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = filled.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("mean"),
                                           F.col(f"s_{c}").alias("sd")) for c in columns]))
    return row.select(stacked.alias("x")).select(
        "x.feature", F.coalesce("x.mean", F.lit(0.0)).alias("mean"),
        F.when(F.coalesce("x.sd", F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("x.sd")).alias("scale"))


def encode_labels(table: DataFrame, label: str = "risk_class_3") -> DataFrame:
    """Distinct labels in code-point order with a 0-based index."""
    distinct = table.select(F.col(label).alias("label")).where(F.col("label").isNotNull()).distinct()
    w = Window.orderBy("label")  # over the few distinct labels only
    return distinct.select("label", (F.row_number().over(w) - 1).cast("int").alias("index"))


# ---------------------------------------------------------------------------
# pyspark.ml stages


class _ValuesParams(HasInputCols):
    values = Param(Params._dummy(), "values", "one learned value per input column",
                   typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "one divisor per input column",
                   typeConverter=TypeConverters.toListFloat)


class MedianFillModel(Model, _ValuesParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fills null/NaN in ``inputCols`` with learned training medians."""

    @keyword_only
    def __init__(self, inputCols=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        medians = dict(zip(self.getInputCols(), self.getOrDefault(self.values)))
        return fill_columns(dataset, medians)


class MedianFill(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns exact training medians (see ``exact_medians``)."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> MedianFillModel:
        cols = self.getInputCols()
        med = {r.feature: r.median for r in exact_medians(dataset, cols).collect()}  # one row per feature
        return MedianFillModel(inputCols=cols, values=[float(med[c]) for c in cols])


class PopulationScalerModel(Model, _ValuesParams, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / scale for each input column, in place."""

    @keyword_only
    def __init__(self, inputCols=None, values=None, scales=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = {c: (m, s) for c, m, s in zip(self.getInputCols(), self.getOrDefault(self.values),
                                               self.getOrDefault(self.scales))}
        return dataset.select(*[((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) if c in stats
                                else F.col(c) for c in dataset.columns])


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns means and population standard deviations (1 when 0)."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        st = {r.feature: (r.mean, r.scale) for r in population_scaling(dataset, cols).collect()}  # per feature
        return PopulationScalerModel(inputCols=cols, values=[float(st[c][0]) for c in cols],
                                     scales=[float(st[c][1]) for c in cols])
