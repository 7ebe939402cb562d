"""Data-quality profiles: stage funnels, class balance, key duplicates,
ratio coverage and feature-set checks.

Each profile is one aggregation pass (or a few) over the table it describes,
so its cost does not grow with the number of reported columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from esgcredit.functions.text import non_blank
from esgcredit.presets import FEATURE_SETS, REQUIRED_COLUMNS


def _combine(*one_row_frames: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side (equi-join on a constant key)."""
    out = one_row_frames[0].withColumn("_k", F.lit(1))
    for frame in one_row_frames[1:]:
        out = out.join(frame.withColumn("_k", F.lit(1)), "_k")
    return out.drop("_k")


def curation_funnel(rating_records: DataFrame, esg_records: DataFrame, harmonized: DataFrame,
                    esg_keyed: DataFrame, matched: DataFrame, strict: bool = False) -> DataFrame:
    """Counts through curation: raw records per feed, rated issuers, rated
    issuers with ESG, joined rows before and after the target filter."""
    from esgcredit.operators.curation import target_filter
    raw_r = rating_records.agg(F.count(F.lit(1)).alias("ratings_rows_raw"))
    raw_e = esg_records.agg(F.count(F.lit(1)).alias("esg_rows_raw"))
    rated = harmonized.select("organization_number").distinct()
    rated_n = rated.agg(F.count(F.lit(1)).alias("rated_orgs"))
    with_esg = rated.join(esg_keyed.select("organization_number").distinct(), "organization_number") \
        .agg(F.count(F.lit(1)).alias("rated_orgs_with_esg"))
    m = matched.agg(F.count(F.lit(1)).alias("matched_rows_before_target_filter"))
    final = target_filter(matched, strict).agg(F.count(F.lit(1)).alias("final_rows"))
    return _combine(raw_r, raw_e, rated_n, with_esg, m, final)


def quality_funnel(curated: DataFrame, gated: DataFrame, labelled: DataFrame, panel: DataFrame) -> DataFrame:
    """Counts through panel building: input, with target, passing the gate,
    surplus issuer-year rows and final rows."""
    a = curated.agg(F.count(F.lit(1)).alias("rows_input"),
                    F.count_if(non_blank("siI_RatingNormalized")).alias("rows_with_non_null_target"))
    b = gated.agg(F.count_if(F.col("passed")).alias("rows_after_required_fields"))
    c = labelled.groupBy("organization_number", "period_year").agg((F.count(F.lit(1)) - 1).alias("s")) \
        .agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("duplicate_issuer_year_keys"))
    d = panel.agg(F.count(F.lit(1)).alias("rows_after_dedup"))
    share = F.when(F.col("rows_input") > 0, F.col("rows_with_non_null_target") / F.col("rows_input")).otherwise(0.0)
    return (_combine(a, b, c, d)
            .select("rows_input", "rows_with_non_null_target", share.alias("target_share"),
                    "rows_after_required_fields", "duplicate_issuer_year_keys", "rows_after_dedup"))


def class_balance(panel: DataFrame, label: str = "risk_class_3", max_share: float = 0.60,
                  min_share: float = 0.15) -> DataFrame:
    """Per class: count, share, balanced weight n / (k * count), and an
    imbalance flag (largest share above ``max_share`` or smallest below
    ``min_share``, both strict)."""
    counts = panel.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy()  # over k class rows only
    n = F.sum("count").over(w)
    k = F.count(F.lit(1)).over(w)
    share = F.col("count") / n
    out = counts.select(label, "count", share.alias("share"), (n / (k * F.col("count"))).alias("weight"))
    imb = (F.max("share").over(w) > max_share) | (F.min("share").over(w) < min_share)
    return out.withColumn("imbalanced", imb)


def class_balance_by_year(panel: DataFrame) -> DataFrame:
    counts = panel.groupBy("period_year", "risk_class_3").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("period_year")  # classes of one year: at most k rows
    return counts.withColumn("share", F.col("count") / F.sum("count").over(w))


def duplicate_keys(labelled: DataFrame) -> DataFrame:
    """Issuer-years occurring more than once before deduplication."""
    return (labelled.groupBy("organization_number", "period_year").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select("organization_number", "period_year",
                    F.concat_ws("-", "organization_number", F.col("period_year").cast("string")).alias("key_label"),
                    (F.col("n") - 1).alias("surplus")))


def dataset_profile(table: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Shape, missing required columns, duplicate keys and year range."""
    missing = [c for c in required if c not in table.columns]
    # One pass: rows per issuer-year key (partially aggregated), then the
    # shape, duplicates and years over the keys.
    # A table without a key column is described all the same.
    key = [F.col(c) if c in table.columns else F.lit(None).cast(t).alias(c) for c, t in (("organization_number", "string"), ("period_year", "int"))]
    keys = table.select(*key).groupBy("organization_number", "period_year").agg(F.count(F.lit(1)).alias("n"))
    base = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
                    F.min("period_year").alias("min_year"), F.max("period_year").alias("max_year"),
                    F.sort_array(F.collect_set("period_year")).alias("years"),
                    F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
    return base.select(
        "n_rows", F.lit(len(table.columns)).alias("n_columns"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_required"),
        "duplicate_rows", (F.col("duplicate_rows") == 0).alias("duplicate_check_passed"),
        F.col("min_year").cast("int").alias("min_year"), F.col("max_year").cast("int").alias("max_year"),
        F.col("years").cast("array<int>").alias("years"))


def _present(col: str, dtype) -> F.Column:
    c = F.col(col)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def column_rates(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null (and non-NaN) share of rows per column: one pass, unpivoted."""
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    n = F.count(F.lit(1))
    aggs = [(F.count_if(_present(c, types[c])) / n).alias(c) for c in columns]
    if not columns:
        return table.sparkSession.createDataFrame([], "column_name string, non_null_rate double")
    wide = table.agg(*aggs)
    return wide.unpivot([], list(columns), "column_name", "non_null_rate")


def enrichment_coverage(table: DataFrame, prefix: str = "yf_") -> DataFrame:
    cols = [c for c in table.columns if c.startswith(prefix)]
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    any_val = F.lit(False)
    for c in cols:
        any_val = any_val | _present(c, types[c])
    if not cols:
        counts = table.agg(F.count_if(any_val).alias("rows_with_any_yf"),
                           F.count_if(~any_val).alias("rows_without_yf"))
        return _combine(column_rates(table, cols), counts)
    # Rates and counts in one aggregate, then one row per column.
    n = F.count(F.lit(1))
    wide = table.agg(*[(F.count_if(_present(c, types[c])) / n).alias(c) for c in cols],
                     F.count_if(any_val).alias("rows_with_any_yf"), F.count_if(~any_val).alias("rows_without_yf"))
    return (wide.unpivot(["rows_with_any_yf", "rows_without_yf"], cols, "column_name", "non_null_rate")
            .select("column_name", "non_null_rate", "rows_with_any_yf", "rows_without_yf"))


def ratio_coverage_by_class(table: DataFrame, prefix: str = "yf_") -> DataFrame:
    cols = [c for c in table.columns if c.startswith(prefix)]
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    any_val = F.lit(False)
    for c in cols:
        any_val = any_val | _present(c, types[c])
    return (table.groupBy("risk_class_3")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_val).alias("rows_with_any_yf"))
            .withColumn("share", F.col("rows_with_any_yf") / F.col("rows")))


def _set_table(spark, feature_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    rows = [(name, i, col) for name, cols in feature_sets.items() for i, col in enumerate(cols)]
    return spark.createDataFrame(rows, "feature_set string, position int, feature string")


def feature_set_missingness(table: DataFrame,
                            feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS) -> DataFrame:
    present_cols = sorted({c for cols in feature_sets.values() for c in cols if c in table.columns})
    rates = column_rates(table, present_cols).withColumnRenamed("column_name", "feature")
    sets = _set_table(table.sparkSession, feature_sets)
    joined = sets.join(F.broadcast(rates), "feature", "left")
    return (joined.groupBy("feature_set")
            .agg(F.coalesce(F.avg("non_null_rate"), F.lit(0.0)).alias("avg_non_null_rate"),
                 F.coalesce(F.min("non_null_rate"), F.lit(0.0)).alias("min_non_null_rate"),
                 F.coalesce(F.max("non_null_rate"), F.lit(0.0)).alias("max_non_null_rate")))


def feature_set_compatibility(table: DataFrame,
                              feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS) -> DataFrame:
    """Per set: feature count, absent columns (set order) and a flag; plus an
    overall flag.  Needs only the table's schema."""
    rows = []
    for name, cols in feature_sets.items():
        missing = [c for c in cols if c not in table.columns]
        rows.append((name, len(cols), missing, not missing))
    all_ok = bool(rows) and all(r[3] for r in rows)
    schema = "feature_set string, feature_count int, missing_columns array<string>, compatible boolean"
    df = table.sparkSession.createDataFrame(rows, schema)
    return df.withColumn("all_compatible", F.lit(all_ok))


def feature_views(table: DataFrame, feature_set: str,
                  feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
                  target: str = "risk_class_3", group: str = "organization_number",
                  year: str = "period_year") -> DataFrame:
    """Project onto one named feature set with target, issuer and year."""
    if feature_set not in feature_sets:
        raise ValueError(f"unknown feature set: {feature_set}")
    cols = list(feature_sets[feature_set])
    absent = [c for c in [group, year, target, *cols] if c not in table.columns]
    if absent:
        raise ValueError(f"columns missing for {feature_set}: {absent}")
    return table.select(group, year, target, *cols)


def approx_feature_quantiles(panel: DataFrame, columns: Sequence[str],
                             probabilities: Sequence[float] = (0.25, 0.5, 0.75),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per (feature, class) within rank error 1/accuracy."""
    long = panel.select("risk_class_3", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])).alias("x")) \
        .select("x.feature", "risk_class_3", "x.value").where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = F.percentile_approx("value", list(probabilities), accuracy)
    out = long.groupBy("feature", "risk_class_3").agg(F.count(F.lit(1)).alias("count"), q.alias("q"))
    return out.select("feature", "risk_class_3", "count",
                      *[F.col("q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(probabilities)])
