"""Jobs over stored run outputs (predictions and importances).

Every job takes ``(spark, data_dir)`` and reads ``run_predictions`` or
``run_importances`` under that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from esgcredit.operators import evaluation as E
from esgcredit.session import job_path
from esgcredit.sources import sinks
from esgcredit.sources.tables import Tables


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).run_predictions


def latest_run_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.latest_run_scan(_preds(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_metrics(_preds(spark, data_dir))


def roc_auc_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc_ovr(_preds(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(_preds(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.probability_calibration(_preds(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(_preds(spark, data_dir))


def seed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.seed_summary(_preds(spark, data_dir))


def reclassification(spark: SparkSession, data_dir: str, model_name: str = "random_forest",
                     feature_set_a: str = "financial_enriched", feature_set_b: str = "esg_financial_enriched",
                     pattern: str = "high yield") -> DataFrame:
    return E.reclassification(_preds(spark, data_dir), model_name, feature_set_a, feature_set_b, pattern)


def reclassification_summary(spark: SparkSession, data_dir: str, model_name: str = "random_forest",
                             feature_set_a: str = "financial_enriched",
                             feature_set_b: str = "esg_financial_enriched",
                             pattern: str = "high yield") -> DataFrame:
    """Per-split means of the per-seed comparison; writes both tables."""
    per_seed = E.reclassification(_preds(spark, data_dir), model_name, feature_set_a, feature_set_b, pattern)
    path = job_path(spark, "reclassification_summary")
    sinks.write_parquet(per_seed, f"{path}/per_seed", order=["split_type", "seed"])
    per_seed = spark.read.parquet(f"{path}/per_seed")
    summary = E.reclassification_summary(per_seed)
    sinks.write_parquet(summary, f"{path}/summary", order=["split_type"])
    return spark.read.parquet(f"{path}/summary")


def metric_matrix(spark: SparkSession, data_dir: str, metric: str = "f1_macro") -> DataFrame:
    return E.metric_matrix(E.seed_summary(_preds(spark, data_dir)), metric)


def top_runs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return E.top_runs(_preds(spark, data_dir), n)


def top_configurations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return E.top_configurations(E.seed_summary(_preds(spark, data_dir)), n)


def split_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.split_leaderboard(E.seed_summary(_preds(spark, data_dir)))


def best_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.best_per_model(E.seed_summary(_preds(spark, data_dir)))


def esg_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.esg_uplift(_preds(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str, top_n: int = 15) -> DataFrame:
    return E.top_features(Tables(spark, data_dir).run_importances, top_n)


def top_confusions(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    preds = _preds(spark, data_dir)
    return E.top_confusions(preds, E.seed_summary(preds), top_n)


def report_repeated_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All report data of the repeated-seed study, written as tables under
    ``jobs/report_repeated_seeds``; returns an index of what was written
    (table, rows)."""
    preds = _preds(spark, data_dir)
    importances = Tables(spark, data_dir).run_importances
    path = job_path(spark, "report_repeated_seeds")
    sinks.write_parquet(E.seed_summary(preds), f"{path}/seed_summary")
    summary = spark.read.parquet(f"{path}/seed_summary")
    tables = {f"metric_matrix_{m}": E.metric_matrix(summary, m) for m in ("f1_macro", "roc_auc_ovr_macro", "accuracy")}
    latest = E.latest_run_scan(preds)
    latest_preds = preds.join(latest.select("run_file", "seed"), ["run_file", "seed"], "left_semi")
    tables.update({
        "roc_curve": E.roc_curve(latest_preds),
        "top_features": E.top_features(importances.join(latest.select("run_file"), "run_file", "left_semi"), 15),
        "top_configurations": E.top_configurations(summary, 10),
        "split_leaderboard": E.split_leaderboard(summary),
        "best_per_model": E.best_per_model(summary),
        "top_confusions": E.top_confusions(preds, summary, 5),
        "reclassification": E.reclassification(preds),
    })
    index = []
    for name, df in tables.items():
        sinks.write_parquet(df, f"{path}/{name}")
        index.append(spark.read.parquet(f"{path}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), "rows"))
    out = index[0]
    for part in index[1:]:
        out = out.unionByName(part)
    return out
