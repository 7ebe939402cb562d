"""Evaluation of stored model runs: run keys, metrics, exact ROC AUC, ROC
curves, confusion matrices, seed summaries, reclassification and rankings.

All jobs read one predictions table ``(run_file, seed, row_index,
true_label, predicted_label, prob_<class>...)`` and group by run, so one
job evaluates any number of runs.  Row-level data is first reduced to counts
per (run, label pair) or per (run, class, distinct score); the running sums
ROC needs are two-level (score buckets, then inside a bucket) so no task
holds a whole run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from esgcredit.operators.ranking import exclusive_prefix_sums
from esgcredit.presets import FEATURE_SETS, MODEL_NAMES, PROB_COLUMNS, RISK_CLASSES, SPLIT_TYPES

METRICS = ("accuracy", "precision_macro", "recall_macro", "f1_macro", "f1_weighted", "roc_auc_ovr_macro")
RUN_KEY = ("split_type", "feature_set", "model_name")

# ---------------------------------------------------------------------------
# Run keys


def parse_run_file(run_file: Column, feature_sets: Sequence[str] = tuple(FEATURE_SETS),
                   models: Sequence[str] = MODEL_NAMES, splits: Sequence[str] = SPLIT_TYPES) -> list[Column]:
    """run_<yyyy-MM-dd>_<feature_set>_<model_name>_<split_type> -> run_date,
    feature_set (longest known name), model_name, split_type; nulls for
    names that do not parse."""
    split_alt = "|".join(splits)
    pattern = rf"^run_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})_(.+)_({split_alt})$"
    date_txt = F.regexp_extract(run_file, pattern, 1)
    middle = F.regexp_extract(run_file, pattern, 2)
    split = F.regexp_extract(run_file, pattern, 3)
    fs_expr, model_expr = None, None
    for fs in sorted(feature_sets, key=len, reverse=True):
        rest = F.substring(middle, len(fs) + 2, 1000)
        ok = middle.startswith(fs + "_") & rest.isin(list(models))
        fs_expr = F.when(ok, F.lit(fs)) if fs_expr is None else fs_expr.when(ok, F.lit(fs))
        model_expr = F.when(ok, rest) if model_expr is None else model_expr.when(ok, rest)
    valid = (date_txt != "") & fs_expr.isNotNull()
    return [F.when(valid, F.try_to_date(date_txt, "yyyy-MM-dd")).alias("run_date"),
            F.when(valid, fs_expr).alias("feature_set"), F.when(valid, model_expr).alias("model_name"),
            F.when(valid, split).alias("split_type")]


def run_catalog(predictions: DataFrame) -> DataFrame:
    """One row per parsable run_file: run key, date, seed count, seed."""
    runs = predictions.groupBy("run_file").agg(F.count_distinct("seed").alias("n_seeds"),
                                               F.min("seed").alias("seed"))
    return runs.select("run_file", *parse_run_file(F.col("run_file")), "n_seeds", "seed") \
        .where(F.col("feature_set").isNotNull())


def latest_run_scan(predictions: DataFrame) -> DataFrame:
    """Newest single-seed run per configuration."""
    single = run_catalog(predictions).where(F.col("n_seeds") == 1)
    best = F.max_by(F.struct("run_date", "run_file", "seed"), F.struct("run_date", "run_file"))
    return (single.groupBy("feature_set", "model_name", "split_type").agg(best.alias("b"))
            .select("feature_set", "model_name", "split_type", "b.run_date", "b.run_file", "b.seed"))


def repeated_seed_runs(predictions: DataFrame) -> DataFrame:
    return run_catalog(predictions).where(F.col("n_seeds") > 1) \
        .select("run_file", "run_date", "feature_set", "model_name", "split_type")


# ---------------------------------------------------------------------------
# Metrics


def confusion_counts(predictions: DataFrame, keys: Sequence[str] = ("run_file", "seed")) -> DataFrame:
    return predictions.groupBy(*keys, "true_label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))


def classification_metrics(predictions: DataFrame, keys: Sequence[str] = ("run_file", "seed")) -> DataFrame:
    """Accuracy and macro / weighted precision, recall and F1 per run.

    Labels are those seen as true or predicted in the run; 0/0 counts as 0.
    """
    keys = list(keys)
    cm = confusion_counts(predictions, keys)
    as_true = cm.select(*keys, F.col("true_label").alias("label"), "n",
                        (F.col("true_label") == F.col("predicted_label")).alias("hit"), F.lit(True).alias("t"))
    as_pred = cm.select(*keys, F.col("predicted_label").alias("label"), "n",
                        (F.col("true_label") == F.col("predicted_label")).alias("hit"), F.lit(False).alias("t"))
    per_label = as_true.unionByName(as_pred).groupBy(*keys, "label").agg(
        F.sum(F.when(F.col("t") & F.col("hit"), F.col("n")).otherwise(0)).alias("tp"),
        F.sum(F.when(~F.col("t") & ~F.col("hit"), F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("t") & ~F.col("hit"), F.col("n")).otherwise(0)).alias("fn"),
        F.sum(F.when(F.col("t"), F.col("n")).otherwise(0)).alias("support"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    per_label = per_label.select(
        *keys, "label", "tp", "support",
        F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0).alias("recall"),
        F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(0.0).alias("f1"))
    return per_label.groupBy(*keys).agg(
        F.sum("support").alias("test_rows"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("precision").alias("precision_macro"),
        F.avg("recall").alias("recall_macro"),
        F.avg("f1").alias("f1_macro"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_weighted"),
    ).select(*keys, F.col("test_rows").cast("bigint").alias("test_rows"), "accuracy", "precision_macro",
             "recall_macro", "f1_macro", "f1_weighted")


def _class_scores(predictions: DataFrame, keys: Sequence[str],
                  classes: Sequence[str] = RISK_CLASSES) -> DataFrame:
    """Counts of positives and negatives per (run, class, distinct score)."""
    keys = list(keys)
    long = predictions.select(*keys, "true_label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("class_label"), F.col(PROB_COLUMNS[c]).alias("score")) for c in classes
    ])).alias("x")).select(*keys, "true_label", "x.class_label", "x.score")
    pos = F.col("true_label") == F.col("class_label")
    return long.groupBy(*keys, "class_label", "score").agg(
        F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg"))


def roc_auc_ovr(predictions: DataFrame, keys: Sequence[str] = ("run_file", "seed"),
                classes: Sequence[str] = RISK_CLASSES) -> DataFrame:
    """Exact one-vs-rest AUC per class (ties count half) and their mean."""
    keys = list(keys)
    g = _class_scores(predictions, keys, classes)
    g = exclusive_prefix_sums(g, [*keys, "class_label"], "score", ["neg"])
    per_class = g.groupBy(*keys, "class_label").agg(
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("p"), F.sum("neg").alias("q"))
    per_class = per_class.withColumn(
        "auc", F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("wins") / (F.col("p") * F.col("q"))))
    names = {c: "auc_" + PROB_COLUMNS[c][len("prob_"):] for c in classes}
    wide = per_class.groupBy(*keys).pivot("class_label", list(classes)).agg(F.first("auc"))
    cols = [F.col(f"`{c}`").alias(names[c]) for c in classes]
    out = wide.select(*keys, *cols)
    mean = sum((F.col(names[c]) for c in classes), F.lit(0.0)) / len(classes)
    any_null = F.lit(False)
    for c in classes:
        any_null = any_null | F.col(names[c]).isNull()
    return out.withColumn("roc_auc_ovr_macro", F.when(~any_null, mean))


def roc_curve(predictions: DataFrame, keys: Sequence[str] = ("run_file", "seed"),
              classes: Sequence[str] = RISK_CLASSES) -> DataFrame:
    """ROC points per (run, class) with redundant collinear points dropped;
    (0, 0) with a null threshold is prepended."""
    keys = list(keys)
    g = _class_scores(predictions, keys, classes)
    ck = [*keys, "class_label"]
    totals = g.groupBy(*ck).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")) \
        .where((F.col("P") > 0) & (F.col("N") > 0))
    g = g.join(totals, ck).withColumn("neg_score", -F.col("score")).withColumn("one", F.lit(1))
    g = exclusive_prefix_sums(g, ck, "neg_score", ["pos", "neg", "one"])
    pts = g.select(*ck, "P", "N", F.col("score").alias("threshold"), F.col("one_before").alias("j"),
                   (F.col("pos_before") + F.col("pos")).alias("tps"),
                   (F.col("neg_before") + F.col("neg")).alias("fps"))
    count = pts.groupBy(*ck).agg(F.count(F.lit(1)).alias("m"))
    prev = pts.select(*ck, (F.col("j") + 1).alias("j"), F.col("tps").alias("tp_prev"), F.col("fps").alias("fp_prev"))
    nxt = pts.select(*ck, (F.col("j") - 1).alias("j"), F.col("tps").alias("tp_next"), F.col("fps").alias("fp_next"))
    joined = pts.join(count, ck).join(prev, [*ck, "j"], "left").join(nxt, [*ck, "j"], "left")
    d2_fp = F.col("fp_next") - 2 * F.col("fps") + F.col("fp_prev")
    d2_tp = F.col("tp_next") - 2 * F.col("tps") + F.col("tp_prev")
    keep = (F.col("j") == 0) | (F.col("j") == F.col("m") - 1) | (d2_fp != 0) | (d2_tp != 0)
    kept = joined.where(keep).select(*ck, "j", "threshold", (F.col("fps") / F.col("N")).alias("fpr"),
                                     (F.col("tps") / F.col("P")).alias("tpr"))
    origin = totals.select(*ck, F.lit(-1).cast("bigint").alias("j"), F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    allp = kept.unionByName(origin)
    w = Window.partitionBy(*ck).orderBy("j")
    return allp.select(*keys, "class_label", (F.row_number().over(w) - 1).cast("int").alias("point_no"),
                       "threshold", "fpr", "tpr")


def probability_calibration(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted probability against observed share, per run, class and probability range.

    All seeds of a run count together and repeated predictions once.  Probabilities that
    are NaN or outside 0 to 1 are left out.  ``calibration_error`` is the mean distance
    between the two over all of the run's predictions for the class.
    """
    key = ["run_file", "class_label"]
    once = predictions.dropDuplicates(["run_file", "seed", "row_index"])
    long = once.select("run_file", "true_label", F.inline(F.array(*[
        F.struct(F.lit(c).alias("class_label"), F.col(column).alias("p")) for c, column in PROB_COLUMNS.items()])))
    ranges = long.where("p >= 0 and p <= 1").groupBy(*key, F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("p").alias("mean_probability"),
        F.avg(F.coalesce(F.col("true_label") == F.col("class_label"), F.lit(False)).cast("int")).alias("observed_share"))
    distance = F.col("predictions") * F.abs(F.col("mean_probability") - F.col("observed_share"))
    whole = Window.partitionBy(*key)  # at most ``bins`` rows
    return ranges.withColumn("calibration_error", F.round(F.sum(distance).over(whole) / F.sum("predictions").over(whole), 9))


def confusion_matrix(predictions: DataFrame, keys: Sequence[str] = ("run_file", "seed"),
                     labels: Sequence[str] = RISK_CLASSES) -> DataFrame:
    """Dense label-by-label counts per run, empty cells included."""
    keys = list(keys)
    grid = F.array(*[F.struct(F.lit(t).alias("true_label"), F.lit(p).alias("predicted_label"))
                     for t in labels for p in labels])
    cells = (predictions.select(*keys).distinct()
             .select(*keys, F.explode(grid).alias("cell")).select(*keys, "cell.*"))
    counts = confusion_counts(predictions.where(F.col("true_label").isin(list(labels))
                                                & F.col("predicted_label").isin(list(labels))), keys)
    return (cells.join(counts, [*keys, "true_label", "predicted_label"], "left")
            .select(*keys, "true_label", "predicted_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def run_metrics(predictions: DataFrame, keys: Sequence[str] = ("run_file", "seed")) -> DataFrame:
    """classification_metrics with roc_auc_ovr_macro."""
    keys = list(keys)
    return classification_metrics(predictions, keys).join(
        roc_auc_ovr(predictions, keys).select(*keys, "roc_auc_ovr_macro"), keys, "left")


def seed_summary(predictions: DataFrame) -> DataFrame:
    """Mean and sample std of the six metrics over repeated-seed runs per
    configuration; std 0 with fewer than two values."""
    runs = repeated_seed_runs(predictions)
    preds = predictions.join(runs.select("run_file"), "run_file", "left_semi")
    m = run_metrics(preds).join(runs, "run_file")
    aggs = []
    for metric in METRICS:
        aggs.append(F.avg(metric).alias(f"{metric}_mean"))
        aggs.append(F.coalesce(F.stddev_samp(metric), F.lit(0.0)).alias(f"{metric}_std"))
    return m.groupBy(*RUN_KEY).agg(*aggs, F.count(F.lit(1)).cast("int").alias("n_seeds"))


def newest_repeated_runs(predictions: DataFrame) -> DataFrame:
    """The newest repeated-seed run of each configuration."""
    return repeated_seed_runs(predictions).groupBy("feature_set", "model_name", "split_type").agg(
        F.max_by("run_file", F.struct("run_date", "run_file")).alias("run_file"))


#: Financial feature sets and the same sets with ESG features added.
ESG_ADDED = {"financial_only": "esg_financial", "financial_enriched": "esg_financial_enriched"}


def esg_uplift(predictions: DataFrame) -> DataFrame:
    """How much ESG features change each model's scores, seed by seed.

    For each split, model, financial feature set and metric: mean and sample
    standard deviation of (score with ESG - score without) over the seeds that
    have both, and the number of seeds with a better or worse score.
    """
    with_base = {esg: base for base, esg in ESG_ADDED.items()}
    runs = newest_repeated_runs(predictions).where(F.col("feature_set").isin([*ESG_ADDED, *with_base]))
    scores = run_metrics(predictions.join(runs.select("run_file"), "run_file", "left_semi")).join(F.broadcast(runs), "run_file")
    base_of = F.create_map(*[F.lit(x) for pair in with_base.items() for x in pair])
    esg_of = F.create_map(*[F.lit(x) for pair in ESG_ADDED.items() for x in pair])
    has_esg = F.col("feature_set").isin(list(with_base))
    long = scores.select("split_type", "model_name", "seed", has_esg.alias("has_esg"),
                         F.coalesce(F.try_element_at(base_of, "feature_set"), "feature_set").alias("base_set"),
                         F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("score")) for m in METRICS])))
    key = ["split_type", "model_name", "base_set", "metric"]
    paired = long.groupBy(*key, "seed").agg(
        (F.max(F.when(F.col("has_esg"), F.col("score"))) - F.max(F.when(~F.col("has_esg"), F.col("score")))).alias("d"))
    return paired.where(F.col("d").isNotNull()).groupBy(*key).agg(
        F.count("d").cast("int").alias("n_seeds"), F.round(F.avg("d"), 9).alias("mean_difference"),
        F.round(F.coalesce(F.stddev_samp("d"), F.lit(0.0)), 9).alias("std_difference"),
        F.count_if(F.col("d") > 1e-9).cast("int").alias("n_better"),
        F.count_if(F.col("d") < -1e-9).cast("int").alias("n_worse"),
    ).select("split_type", "model_name", "base_set", F.element_at(esg_of, F.col("base_set")).alias("esg_set"), "metric",
             "n_seeds", "mean_difference", "std_difference", "n_better", "n_worse")


def reclassification(predictions: DataFrame, model_name: str = "random_forest",
                     feature_set_a: str = "financial_enriched",
                     feature_set_b: str = "esg_financial_enriched",
                     pattern: str = "high yield") -> DataFrame:
    """Row-by-row comparison of two feature sets' predictions per split and seed."""
    runs = newest_repeated_runs(predictions).where(F.col("model_name") == model_name)
    p = predictions.join(runs, "run_file").select("split_type", "feature_set", "seed", "row_index", "predicted_label")
    a = p.where(F.col("feature_set") == feature_set_a).select("split_type", "seed", "row_index", F.col("predicted_label").alias("la"))
    b = p.where(F.col("feature_set") == feature_set_b).select("split_type", "seed", "row_index", F.col("predicted_label").alias("lb"))
    both_sides = (a.select("split_type", "seed").distinct()
                  .join(b.select("split_type", "seed").distinct(), ["split_type", "seed"]))
    j = a.join(b, ["split_type", "seed", "row_index"], "full_outer").join(both_sides, ["split_type", "seed"], "left_semi")
    rx = f"(?i){pattern}"
    compared = F.col("la").isNotNull() & F.col("lb").isNotNull()
    hy_a = F.coalesce(F.col("la").rlike(rx), F.lit(False))
    hy_b = F.coalesce(F.col("lb").rlike(rx), F.lit(False))
    out = j.groupBy("split_type", "seed").agg(
        F.count_if(compared).alias("n_compared"),
        F.count_if(~compared).alias("dropped_due_to_misalignment"),
        F.count_if(compared & (F.col("la") != F.col("lb"))).alias("total_reclassified"),
        F.count_if(compared & hy_a & ~hy_b).alias("hy_to_ig"),
        F.count_if(compared & ~hy_a & hy_b).alias("ig_to_hy"))
    return out.select(
        "split_type", "seed", F.lit(model_name).alias("model_name"), F.lit(feature_set_a).alias("feature_set_a"),
        F.lit(feature_set_b).alias("feature_set_b"), "n_compared", "dropped_due_to_misalignment",
        "total_reclassified", "hy_to_ig", "ig_to_hy",
        F.when(F.col("n_compared") > 0, F.col("total_reclassified") / F.col("n_compared")).otherwise(0.0)
        .alias("reclass_rate"))


def reclassification_summary(per_seed: DataFrame) -> DataFrame:
    return per_seed.groupBy("split_type", "model_name", "feature_set_a", "feature_set_b").agg(
        F.count(F.lit(1)).alias("seeds_compared"),
        F.avg("n_compared").alias("avg_n_compared"),
        F.avg("total_reclassified").alias("avg_total_reclassified"),
        F.avg("hy_to_ig").alias("avg_hy_to_ig"), F.avg("ig_to_hy").alias("avg_ig_to_hy"),
        F.avg("reclass_rate").alias("avg_reclass_rate")) \
        .select("split_type", "model_name", "feature_set_a", "feature_set_b", "seeds_compared", "avg_n_compared",
                "avg_total_reclassified", "avg_hy_to_ig", "avg_ig_to_hy", "avg_reclass_rate")


def metric_matrix(summary: DataFrame, metric: str = "f1_macro",
                  feature_sets: Sequence[str] = tuple(FEATURE_SETS),
                  models: Sequence[str] = MODEL_NAMES) -> DataFrame:
    """Feature set by model grid of one metric's mean and std per split."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric: {metric}")
    grid = (summary.select("split_type").distinct()
            .select("split_type", F.explode(F.array(*[F.lit(s) for s in feature_sets])).alias("feature_set")))
    wide = (summary.where(F.col("model_name").isin(list(models)))
            .groupBy("split_type", "feature_set").pivot("model_name", list(models))
            .agg(F.first(f"{metric}_mean").alias("mean"), F.first(f"{metric}_std").alias("std")))
    out = grid.join(wide, ["split_type", "feature_set"], "left")
    cols = []
    for m in models:
        cols.append(F.coalesce(F.col(f"{m}_mean"), F.lit(0.0)).alias(f"{m}_mean"))
        cols.append(F.coalesce(F.col(f"{m}_std"), F.lit(0.0)).alias(f"{m}_std"))
    return out.select("split_type", "feature_set", *cols)


# ---------------------------------------------------------------------------
# Rankings (the limits are the reports themselves)


def _ranked(df: DataFrame, order: Sequence[Column], limit: int | None, partition: Sequence[str] = ()) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    if limit is not None and not partition:
        df = df.orderBy(*order).limit(limit)
    out = df.withColumn("rank", F.row_number().over(w).cast("int"))
    if limit is not None and partition:
        out = out.where(F.col("rank") <= limit)
    return out


def top_runs(predictions: DataFrame, n: int = 10) -> DataFrame:
    latest = latest_run_scan(predictions)
    preds = predictions.join(latest.select("run_file", "seed"), ["run_file", "seed"], "left_semi")
    m = run_metrics(preds).join(latest.select("run_file", "feature_set", "model_name", "split_type"), "run_file")
    r = _ranked(m, [F.desc("f1_macro"), F.asc("run_file")], n)
    return r.select("rank", "run_file", "feature_set", "model_name", "split_type", "accuracy", "f1_macro",
                    "roc_auc_ovr_macro")


def top_configurations(summary: DataFrame, n: int = 10) -> DataFrame:
    r = _ranked(summary, [F.desc("f1_macro_mean"), *[F.asc(c) for c in RUN_KEY]], n)
    return r.select("rank", *RUN_KEY, "f1_macro_mean", "f1_macro_std", "roc_auc_ovr_macro_mean", "n_seeds")


def split_leaderboard(summary: DataFrame) -> DataFrame:
    r = _ranked(summary, [F.desc("f1_macro_mean"), F.asc("feature_set"), F.asc("model_name")], None, ["split_type"])
    return r.select(*RUN_KEY, "rank", "f1_macro_mean", "f1_macro_std", "accuracy_mean", "roc_auc_ovr_macro_mean")


def best_per_model(summary: DataFrame) -> DataFrame:
    r = _ranked(summary, [F.desc("f1_macro_mean"), F.asc("split_type"), F.asc("feature_set")], 1, ["model_name"])
    return r.select(*RUN_KEY, "f1_macro_mean", "f1_macro_std", "roc_auc_ovr_macro_mean")


def top_features(importances: DataFrame, top_n: int = 15) -> DataFrame:
    r = _ranked(importances, [F.desc("importance"), F.asc("feature")], top_n, ["run_file"])
    return r.select("run_file", "rank", "feature", "importance")


def top_confusions(predictions: DataFrame, summary: DataFrame, top_n: int = 5) -> DataFrame:
    top = top_configurations(summary, top_n).select("rank", *RUN_KEY)
    latest = latest_run_scan(predictions)
    picked = top.join(latest, list(RUN_KEY)).select("rank", "run_file", "seed")
    preds = predictions.join(F.broadcast(picked.select("run_file", "seed")), ["run_file", "seed"], "left_semi")
    cm = confusion_matrix(preds)
    return cm.join(F.broadcast(picked), ["run_file", "seed"]).select("rank", "run_file", "true_label",
                                                                       "predicted_label", "n")
