"""Jobs over the modelling table: splits, preprocessing statistics, model
fits, scoring, importances, model storage and the experiment grids.

Every job takes ``(spark, data_dir)`` and builds the modelling table from
the input tables under that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from esgcredit.operators import preprocess as Pre
from esgcredit.operators import sampling as Smp
from esgcredit.operators import evaluation as E
from esgcredit.operators.esg_score import esg_scores
from esgcredit.operators.explanations import forest_contributions
from esgcredit.operators.models import RunModel, TrainingSet, fit_on, fit_run_model
from esgcredit.plans import experiments as X
from esgcredit.plans.pipeline import CreditData
from esgcredit.presets import FEATURE_SETS, MODEL_NAMES, PROB_COLUMNS, SPLIT_TYPES
from esgcredit.session import job_path
from esgcredit.sources import sinks

ALL_FEATURES = list(FEATURE_SETS["esg_financial_enriched"])
KEY = ["organization_number", "period_year"]


def _materialized_table(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The modelling table written once under the job folder."""
    return CreditData(spark, data_dir).stored_modelling_table(job_path(spark, job, "modelling_table"))


# ---------------------------------------------------------------------------
# Splits and sampling


def _store_split(spark: SparkSession, membership: DataFrame, split_type: str, job: str) -> DataFrame:
    path = job_path(spark, job, "splits")
    membership.withColumn("split_type", F.lit(split_type)).write.mode("overwrite") \
        .partitionBy("seed", "split_type").parquet(path)
    return membership


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    membership = Smp.stratified_split(_materialized_table(spark, data_dir, "stratified_split"), seed, test_size)
    return _store_split(spark, membership, "stratified", "stratified_split")


def grouped_split(spark: SparkSession, data_dir: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    membership = Smp.grouped_split(_materialized_table(spark, data_dir, "grouped_split"), seed, test_size)
    return _store_split(spark, membership, "grouped", "grouped_split")


def random_oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    table = _materialized_table(spark, data_dir, "random_oversample")
    membership = Smp.stratified_split(table, 42)
    train = table.join(membership.where(~F.col("is_test")).select(*KEY), KEY)
    return Smp.random_oversample(train, seed)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return Smp.balanced_weights(_materialized_table(spark, data_dir, "balanced_weights"))


# ---------------------------------------------------------------------------
# Preprocessing statistics (all rows of the modelling table as training rows)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pre.exact_medians(_materialized_table(spark, data_dir, "median_impute"), ALL_FEATURES)


def approx_median_impute(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    return Pre.approx_medians(_materialized_table(spark, data_dir, "approx_median_impute"), ALL_FEATURES, accuracy)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _materialized_table(spark, data_dir, "standardize")
    medians = {r.feature: r.median for r in Pre.exact_medians(table, ALL_FEATURES).collect()}  # per feature
    return Pre.population_scaling(Pre.fill_columns(table.select(*ALL_FEATURES), medians), ALL_FEATURES)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pre.encode_labels(_materialized_table(spark, data_dir, "encode_labels"))


# ---------------------------------------------------------------------------
# Models fitted on all rows (scored on all rows)


def _fit_all_and_score(spark: SparkSession, data_dir: str, model_name: str, job: str) -> DataFrame:
    table = _materialized_table(spark, data_dir, job)
    model = fit_run_model(table, model_name, ALL_FEATURES, seed=42)
    return model.score(table, KEY)


def gaussian_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_all_and_score(spark, data_dir, "naive_bayes", "gaussian_naive_bayes")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_all_and_score(spark, data_dir, "logistic_regression", "logistic_regression")


# ---------------------------------------------------------------------------
# Single runs: fit on the training rows of a split, score its test rows


def _run(spark: SparkSession, data_dir: str, job: str, model_name: str, seed: int, split_type: str,
         feature_set: str, params: dict | None = None, treatment: str = "balanced",
         esg_score: bool = False) -> tuple[RunModel, DataFrame]:
    if split_type.endswith("_split"):
        split_type = split_type[: -len("_split")]
    if model_name not in MODEL_NAMES:
        raise ValueError(f"unknown model: {model_name}")
    table = _materialized_table(spark, data_dir, job)
    key = X.RunKey(seed, split_type, feature_set, model_name)
    if esg_score:
        path = job_path(spark, job, "with_esg_score")
        scores = esg_scores(CreditData(spark, data_dir).with_stored(f"{path}/records", "esg_records").esg_records)
        table.join(scores.select(*KEY, "esg_score"), KEY, "left").write.parquet(f"{path}/table")
        table = spark.read.parquet(f"{path}/table")
    model, _, preds = X.run_once(table, key, params, treatment=treatment, more_features=["esg_score"] if esg_score else [])
    return model, preds


PRED_COLUMNS = [*KEY, "true_label", "predicted_label", *PROB_COLUMNS.values()]


def random_forest(spark: SparkSession, data_dir: str, seed: int = 42, split_type: str = "stratified",
                  feature_set: str = "esg_financial_enriched", params: dict | None = None) -> DataFrame:
    _, preds = _run(spark, data_dir, "random_forest", "random_forest", seed, split_type, feature_set,
                    {"random_forest": params} if params else None)
    return preds.select(*PRED_COLUMNS)


def explain_predictions(spark: SparkSession, data_dir: str, seed: int = 42, split_type: str = "stratified",
                        feature_set: str = "esg_financial_enriched", params: dict | None = None) -> DataFrame:
    """How much each feature raised or lowered the probability that ``random_forest``
    gives to a test row's predicted class.

    ``base`` is the probability without knowing any feature; with the row's
    contributions added it is ``probability``.
    """
    path, features = job_path(spark, "explain_predictions"), list(FEATURE_SETS[feature_set])
    key = X.RunKey(seed, split_type.removesuffix("_split"), feature_set, "random_forest")
    table = _materialized_table(spark, data_dir, "explain_predictions")
    split = X.split_table(X.with_row_index(table), key.split_type, seed)
    model, _, _ = X.run_once(table, key, {"random_forest": params} if params else None, split)
    values = F.array(*[F.col(f).cast("double") for f in features])
    test = model.prep.stages[0].transform(split.where("is_test").withColumn("values", values)).withColumn("filled", values)
    probability = F.coalesce(*[F.when(F.col("predicted_label") == c, F.col(p)) for c, p in PROB_COLUMNS.items()])
    number = F.array_position(F.array(*[F.lit(c) for c in model.labels]), F.col("predicted_label")) - 1
    model.score(test, [*KEY, "values", "filled"]).select(
        *KEY, "values", "filled", "predicted_label", probability.alias("probability"), number.cast("int").alias("class_number")
    ).write.parquet(f"{path}/scored")
    rows = spark.read.parquet(f"{path}/scored")
    if model.classifiers:
        forest = model.classifiers[0]
        rows = rows.join(forest_contributions(rows, forest.nodes(spark), KEY, len(features), len(forest.tops)), KEY)
    else:  # a single class: nothing to explain
        rows = rows.withColumn("base", F.col("probability")).withColumn("contributions", F.array_repeat(F.lit(0.0), len(features)))
    names = F.array(*[F.lit(f) for f in features])
    each = F.inline(F.arrays_zip(names.alias("feature"), F.col("values").alias("value"), F.col("contributions").alias("contribution")))
    return rows.select(*KEY, "predicted_label", "probability", "base", each).select(
        *KEY, "feature", "predicted_label", "probability", "base", "value", "contribution")


def boosted_trees(spark: SparkSession, data_dir: str, seed: int = 42, split_type: str = "stratified",
                  feature_set: str = "esg_financial_enriched", params: dict | None = None) -> DataFrame:
    _, preds = _run(spark, data_dir, "boosted_trees", "xgboost", seed, split_type, feature_set,
                    {"xgboost": params} if params else None)
    return preds.select(*PRED_COLUMNS)


def predict(spark: SparkSession, data_dir: str, model_name: str = "logistic_regression", seed: int = 42,
            split_type: str = "stratified", feature_set: str = "esg_financial_enriched",
            esg_score: bool = False) -> DataFrame:
    """Test-row predictions of one run, stored in the predictions table
    (partitioned by run key) and returned from it.

    ``esg_score`` adds the issuer's ESG score of the year to the features.
    """
    _, preds = _run(spark, data_dir, "predict", model_name, seed, split_type, feature_set, esg_score=esg_score)
    run_id = X.RunKey(seed, split_type, feature_set, model_name).run_id("latest")
    path = job_path(spark, "predict", "predictions", f"run_file={run_id}", f"seed={seed}")
    preds.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("row_index", *PRED_COLUMNS)


def fit_run_model_summary(spark: SparkSession, data_dir: str, model_name: str = "logistic_regression",
                          seed: int = 42, split_type: str = "stratified",
                          feature_set: str = "esg_financial_enriched", treatment: str = "balanced") -> DataFrame:
    """What one run's fitted stages learned from its training rows: per
    feature the median, and for scaled models the mean and scale."""
    model, _ = _run(spark, data_dir, "fit_run_model", model_name, seed, split_type, feature_set, treatment=treatment)
    stages = model.prep.stages
    medians = stages[0].getOrDefault(stages[0].values)
    scaler = stages[1] if len(stages) > 2 else None
    means = scaler.getOrDefault(scaler.values) if scaler else [None] * len(medians)
    scales = scaler.getOrDefault(scaler.scales) if scaler else [None] * len(medians)
    rows = [(model_name, f, float(m), mu, sc) for f, m, mu, sc in zip(model.features, medians, means, scales)]
    return spark.createDataFrame(rows, "model_name string, feature string, median double, mean double, scale double")


def feature_importance(spark: SparkSession, data_dir: str, seed: int = 42, split_type: str = "stratified",
                       feature_set: str = "esg_financial_enriched") -> DataFrame:
    """Importances of every model of one run configuration, ranked."""
    table = _materialized_table(spark, data_dir, "feature_importance")
    split = X.split_table(X.with_row_index(table), split_type, seed)
    with TrainingSet(split.where(~F.col("is_test")), FEATURE_SETS[feature_set], seed) as training:
        rows = [(name, f, v) for name in MODEL_NAMES
                for f, v in fit_on(training, name, training.features, seed).importances()]
    imp = spark.createDataFrame(rows, "model_name string, feature string, importance double")
    from pyspark.sql import Window
    w = Window.partitionBy("model_name").orderBy(F.desc("importance"), F.asc("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def model_store(spark: SparkSession, data_dir: str, model_name: str = "logistic_regression", seed: int = 42,
                split_type: str = "stratified", feature_set: str = "esg_financial_enriched") -> DataFrame:
    """Save the fitted run, reload it and score the test rows with the
    reloaded model; fails if any row differs from the in-memory model's."""
    table = _materialized_table(spark, data_dir, "model_store")
    key = X.RunKey(seed, split_type, feature_set, model_name)
    split = X.split_table(X.with_row_index(table), split_type, seed)
    model, _, preds = X.run_once(table, key, None, split)
    path = job_path(spark, "model_store", "models", key.run_id("latest"))
    model.save(path)
    reloaded = RunModel.load(path)
    test = split.where(F.col("is_test"))
    again = X.score_run(reloaded, test)
    cols = [*KEY, "true_label", "predicted_label", *PROB_COLUMNS.values()]
    diff = preds.select(*cols).exceptAll(again.select(*cols)).limit(1).count() + \
        again.select(*cols).exceptAll(preds.select(*cols)).limit(1).count()
    if diff:
        raise RuntimeError("reloaded model does not reproduce the stored run's predictions")
    return again.select(*cols)


# ---------------------------------------------------------------------------
# Grids


def run_experiment_grid(spark: SparkSession, data_dir: str, params: dict | None = None,
                        parallelism: int = 6, treatment: str = "balanced") -> DataFrame:
    """Forty runs with seed 42: both splits x five feature sets x four models.
    Stores splits, predictions, metrics, importances and models; writes the
    top ten runs by macro F1."""
    table = _materialized_table(spark, data_dir, "run_experiment_grid")
    out = job_path(spark, "run_experiment_grid")
    metrics = X.run_grid(spark, table, out, [42], SPLIT_TYPES, tuple(FEATURE_SETS), MODEL_NAMES, params,
                         save_models=True, parallelism=parallelism, resume=False, treatment=treatment)
    top = metrics.orderBy(F.desc("f1_macro"), F.asc("run_file")).limit(10)
    sinks.write_parquet(top, f"{out}/top_runs")
    return metrics.select("split_type", "feature_set", "model_name", "seed", *E.METRICS, "train_rows", "test_rows")


def run_repeated_seed_grid(spark: SparkSession, data_dir: str, seed_start: int = 0, n_seeds: int = 10,
                           params: dict | None = None, parallelism: int = 6, out_dir: str | None = None,
                           treatment: str = "balanced") -> DataFrame:
    """The forty-run grid for each seed.  Writes the seed summary and the
    reclassification tables from the stored predictions.

    With the same ``out_dir`` a restarted job skips the runs stored there; it
    refuses a folder that holds runs of other rows or parameters.
    """
    table = _materialized_table(spark, data_dir, "run_repeated_seed_grid")
    out = out_dir or job_path(spark, "run_repeated_seed_grid")
    seeds = list(range(seed_start, seed_start + n_seeds))
    metrics = X.run_grid(spark, table, out, seeds, SPLIT_TYPES, tuple(FEATURE_SETS), MODEL_NAMES, params,
                         parallelism=parallelism, resume=True, treatment=treatment)
    preds = spark.read.parquet(f"{out}/predictions")
    sinks.write_parquet(E.seed_summary(preds), f"{out}/seed_summary")
    per_seed = E.reclassification(preds)
    sinks.write_parquet(per_seed, f"{out}/reclassification")
    sinks.write_parquet(E.reclassification_summary(spark.read.parquet(f"{out}/reclassification")),
                        f"{out}/reclassification_summary")
    return metrics.where(F.col("seed").isin(seeds)).select(
        "seed", "split_type", "feature_set", "model_name", *E.METRICS, "train_rows", "test_rows")
