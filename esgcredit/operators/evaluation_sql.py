"""Reference SQL (DuckDB dialect) for the run-evaluation jobs.

Each constant states, over the ``run_predictions`` and ``run_importances``
tables, what the matching job in ``evaluation.py`` returns.  Tests run them
in DuckDB and compare with the Spark jobs.  Shared parts are common table
expressions composed below.
"""

_RUN_KEYS = """
runs AS (
  SELECT run_file, count(DISTINCT seed) AS n_seeds, min(seed) AS seed
  FROM run_predictions GROUP BY run_file
),
parsed AS (
  SELECT run_file, n_seeds, seed,
    regexp_extract(run_file, '^run_([0-9]{4}-[0-9]{2}-[0-9]{2})_(.+)_(stratified|grouped)$', 1) AS d,
    regexp_extract(run_file, '^run_([0-9]{4}-[0-9]{2}-[0-9]{2})_(.+)_(stratified|grouped)$', 2) AS mid,
    regexp_extract(run_file, '^run_([0-9]{4}-[0-9]{2}-[0-9]{2})_(.+)_(stratified|grouped)$', 3) AS split_type
  FROM runs
),
catalog AS (
  SELECT p.run_file, p.n_seeds, p.seed, p.split_type, fs.name AS feature_set,
         substr(p.mid, length(fs.name) + 2) AS model_name, CAST(p.d AS DATE) AS run_date
  FROM parsed p
  JOIN (VALUES ('financial_only'), ('financial_enriched'), ('esg_only'), ('esg_financial'),
               ('esg_financial_enriched')) fs(name)
    ON p.d <> '' AND starts_with(p.mid, fs.name || '_')
   AND substr(p.mid, length(fs.name) + 2) IN ('logistic_regression', 'naive_bayes', 'random_forest', 'xgboost')
  QUALIFY row_number() OVER (PARTITION BY p.run_file ORDER BY length(fs.name) DESC) = 1
)"""

_LATEST = """
latest AS (
  SELECT feature_set, model_name, split_type, run_date, run_file, seed
  FROM catalog WHERE n_seeds = 1
  QUALIFY row_number() OVER (PARTITION BY feature_set, model_name, split_type
                             ORDER BY run_date DESC, run_file DESC) = 1
)"""

_METRICS = """
cm AS (
  SELECT run_file, seed, true_label, predicted_label, count(*) AS n
  FROM {preds} GROUP BY ALL
),
labels AS (
  SELECT run_file, seed, true_label AS label FROM cm
  UNION SELECT run_file, seed, predicted_label FROM cm
),
per_label AS (
  SELECT l.run_file, l.seed, l.label,
    coalesce(sum(n) FILTER (WHERE cm.true_label = l.label AND cm.predicted_label = l.label), 0) AS tp,
    coalesce(sum(n) FILTER (WHERE cm.true_label <> l.label AND cm.predicted_label = l.label), 0) AS fp,
    coalesce(sum(n) FILTER (WHERE cm.true_label = l.label AND cm.predicted_label <> l.label), 0) AS fn,
    coalesce(sum(n) FILTER (WHERE cm.true_label = l.label), 0) AS support
  FROM labels l JOIN cm USING (run_file, seed) GROUP BY ALL
),
metrics AS (
  SELECT run_file, seed, CAST(sum(support) AS BIGINT) AS test_rows,
    sum(tp) / sum(support) AS accuracy,
    avg(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END) AS precision_macro,
    avg(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END) AS recall_macro,
    avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END) AS f1_macro,
    sum(support * CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END) / sum(support)
      AS f1_weighted
  FROM per_label GROUP BY ALL
),
long_scores AS (
  SELECT run_file, seed, true_label, c.class_label,
    CASE c.class_label WHEN 'High Yield' THEN prob_high_yield
                       WHEN 'Investment Grade High Risk' THEN prob_investment_grade_high_risk
                       ELSE prob_investment_grade_low_risk END AS score
  FROM {preds} CROSS JOIN (VALUES ('High Yield'), ('Investment Grade High Risk'),
                                  ('Investment Grade Low Risk')) c(class_label)
),
score_counts AS (
  SELECT run_file, seed, class_label, score,
    count(*) FILTER (WHERE true_label = class_label) AS pos,
    count(*) FILTER (WHERE true_label <> class_label) AS neg
  FROM long_scores GROUP BY ALL
),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_file, seed, class_label ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
  FROM score_counts
),
per_class AS (
  SELECT run_file, seed, class_label,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (neg_before + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
  FROM ranked GROUP BY ALL
),
aucs AS (
  SELECT run_file, seed,
    max(auc) FILTER (WHERE class_label = 'High Yield') AS auc_high_yield,
    max(auc) FILTER (WHERE class_label = 'Investment Grade High Risk') AS auc_investment_grade_high_risk,
    max(auc) FILTER (WHERE class_label = 'Investment Grade Low Risk') AS auc_investment_grade_low_risk
  FROM per_class GROUP BY ALL
),
auc_macro AS (
  SELECT *, CASE WHEN auc_high_yield IS NOT NULL AND auc_investment_grade_high_risk IS NOT NULL
                  AND auc_investment_grade_low_risk IS NOT NULL
             THEN (auc_high_yield + auc_investment_grade_high_risk + auc_investment_grade_low_risk) / 3 END
         AS roc_auc_ovr_macro
  FROM aucs
),
run_metrics AS (
  SELECT m.*, a.roc_auc_ovr_macro FROM metrics m LEFT JOIN auc_macro a USING (run_file, seed)
)"""

_SUMMARY = """
repeated_preds AS (
  SELECT p.* FROM run_predictions p
  WHERE p.run_file IN (SELECT run_file FROM catalog WHERE n_seeds > 1)
),""" + _METRICS.format(preds="repeated_preds") + """,
summary AS (
  SELECT c.split_type, c.feature_set, c.model_name,
    avg(accuracy) AS accuracy_mean, coalesce(stddev_samp(accuracy), 0) AS accuracy_std,
    avg(precision_macro) AS precision_macro_mean, coalesce(stddev_samp(precision_macro), 0) AS precision_macro_std,
    avg(recall_macro) AS recall_macro_mean, coalesce(stddev_samp(recall_macro), 0) AS recall_macro_std,
    avg(f1_macro) AS f1_macro_mean, coalesce(stddev_samp(f1_macro), 0) AS f1_macro_std,
    avg(f1_weighted) AS f1_weighted_mean, coalesce(stddev_samp(f1_weighted), 0) AS f1_weighted_std,
    avg(roc_auc_ovr_macro) AS roc_auc_ovr_macro_mean,
    coalesce(stddev_samp(roc_auc_ovr_macro), 0) AS roc_auc_ovr_macro_std,
    CAST(count(*) AS INTEGER) AS n_seeds
  FROM run_metrics r JOIN catalog c USING (run_file)
  GROUP BY ALL
)"""

_RECLASS = """
rc_preds AS (
  SELECT c.split_type, c.feature_set, p.seed, p.row_index, p.predicted_label
  FROM run_predictions p JOIN catalog c USING (run_file)
  WHERE c.n_seeds > 1 AND c.model_name = 'random_forest'
),
a AS (SELECT split_type, seed, row_index, predicted_label AS la FROM rc_preds WHERE feature_set = 'financial_enriched'),
b AS (SELECT split_type, seed, row_index, predicted_label AS lb FROM rc_preds WHERE feature_set = 'esg_financial_enriched'),
both_sides AS (
  SELECT DISTINCT split_type, seed FROM a INTERSECT SELECT DISTINCT split_type, seed FROM b
),
joined AS (
  SELECT coalesce(a.split_type, b.split_type) AS split_type, coalesce(a.seed, b.seed) AS seed, la, lb
  FROM a FULL OUTER JOIN b USING (split_type, seed, row_index)
),
reclass AS (
  SELECT j.split_type, j.seed, 'random_forest' AS model_name, 'financial_enriched' AS feature_set_a,
    'esg_financial_enriched' AS feature_set_b,
    count(*) FILTER (WHERE la IS NOT NULL AND lb IS NOT NULL) AS n_compared,
    count(*) FILTER (WHERE la IS NULL OR lb IS NULL) AS dropped_due_to_misalignment,
    count(*) FILTER (WHERE la IS NOT NULL AND lb IS NOT NULL AND la <> lb) AS total_reclassified,
    count(*) FILTER (WHERE la IS NOT NULL AND lb IS NOT NULL AND regexp_matches(la, 'high yield', 'i')
                     AND NOT regexp_matches(lb, 'high yield', 'i')) AS hy_to_ig,
    count(*) FILTER (WHERE la IS NOT NULL AND lb IS NOT NULL AND NOT regexp_matches(la, 'high yield', 'i')
                     AND regexp_matches(lb, 'high yield', 'i')) AS ig_to_hy
  FROM joined j JOIN both_sides USING (split_type, seed)
  GROUP BY ALL
)"""

LATEST_RUN_SCAN_SQL = "WITH" + _RUN_KEYS + "," + _LATEST + "\nSELECT * FROM latest"

CLASSIFICATION_METRICS_SQL = "WITH" + _METRICS.format(preds="run_predictions") + """
SELECT run_file, seed, test_rows, accuracy, precision_macro, recall_macro, f1_macro, f1_weighted FROM metrics"""

ROC_AUC_OVR_SQL = "WITH" + _METRICS.format(preds="run_predictions") + "\nSELECT * FROM auc_macro"

CONFUSION_MATRIX_SQL = """
WITH runs AS (SELECT DISTINCT run_file, seed FROM run_predictions),
cells AS (
  SELECT r.run_file, r.seed, t.l AS true_label, p.l AS predicted_label
  FROM runs r
  CROSS JOIN (VALUES ('High Yield'), ('Investment Grade High Risk'), ('Investment Grade Low Risk')) t(l)
  CROSS JOIN (VALUES ('High Yield'), ('Investment Grade High Risk'), ('Investment Grade Low Risk')) p(l)
),
counts AS (SELECT run_file, seed, true_label, predicted_label, count(*) AS n FROM run_predictions GROUP BY ALL)
SELECT c.run_file, c.seed, c.true_label, c.predicted_label, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM cells c LEFT JOIN counts USING (run_file, seed, true_label, predicted_label)"""

SEED_SUMMARY_SQL = "WITH" + _RUN_KEYS + "," + _SUMMARY + "\nSELECT * FROM summary"

RECLASSIFICATION_SQL = "WITH" + _RUN_KEYS + "," + _RECLASS + """
SELECT *, CASE WHEN n_compared > 0 THEN total_reclassified / n_compared ELSE 0 END AS reclass_rate FROM reclass"""

RECLASSIFICATION_SUMMARY_SQL = "WITH" + _RUN_KEYS + "," + _RECLASS + """,
per_seed AS (
  SELECT *, CASE WHEN n_compared > 0 THEN total_reclassified / n_compared ELSE 0 END AS reclass_rate FROM reclass
)
SELECT split_type, model_name, feature_set_a, feature_set_b, count(*) AS seeds_compared,
  avg(n_compared) AS avg_n_compared, avg(total_reclassified) AS avg_total_reclassified,
  avg(hy_to_ig) AS avg_hy_to_ig, avg(ig_to_hy) AS avg_ig_to_hy, avg(reclass_rate) AS avg_reclass_rate
FROM per_seed GROUP BY ALL"""

METRIC_MATRIX_SQL = "WITH" + _RUN_KEYS + "," + _SUMMARY + """,
grid AS (
  SELECT s.split_type, f.name AS feature_set
  FROM (SELECT DISTINCT split_type FROM summary) s
  CROSS JOIN (VALUES ('financial_only'), ('financial_enriched'), ('esg_only'), ('esg_financial'),
                     ('esg_financial_enriched')) f(name)
)
SELECT g.split_type, g.feature_set,
  coalesce(max(f1_macro_mean) FILTER (WHERE model_name = 'logistic_regression'), 0) AS logistic_regression_mean,
  coalesce(max(f1_macro_std) FILTER (WHERE model_name = 'logistic_regression'), 0) AS logistic_regression_std,
  coalesce(max(f1_macro_mean) FILTER (WHERE model_name = 'naive_bayes'), 0) AS naive_bayes_mean,
  coalesce(max(f1_macro_std) FILTER (WHERE model_name = 'naive_bayes'), 0) AS naive_bayes_std,
  coalesce(max(f1_macro_mean) FILTER (WHERE model_name = 'random_forest'), 0) AS random_forest_mean,
  coalesce(max(f1_macro_std) FILTER (WHERE model_name = 'random_forest'), 0) AS random_forest_std,
  coalesce(max(f1_macro_mean) FILTER (WHERE model_name = 'xgboost'), 0) AS xgboost_mean,
  coalesce(max(f1_macro_std) FILTER (WHERE model_name = 'xgboost'), 0) AS xgboost_std
FROM grid g LEFT JOIN summary s USING (split_type, feature_set)
GROUP BY ALL"""

TOP_RUNS_SQL = "WITH" + _RUN_KEYS + "," + _LATEST + """,
latest_preds AS (
  SELECT p.* FROM run_predictions p JOIN latest l USING (run_file, seed)
),""" + _METRICS.format(preds="latest_preds") + """
SELECT CAST(row_number() OVER (ORDER BY f1_macro DESC, run_file) AS INTEGER) AS rank, run_file,
  l.feature_set, l.model_name, l.split_type, accuracy, f1_macro, roc_auc_ovr_macro
FROM run_metrics JOIN latest l USING (run_file)
ORDER BY f1_macro DESC, run_file LIMIT 10"""

TOP_CONFIGURATIONS_SQL = "WITH" + _RUN_KEYS + "," + _SUMMARY + """
SELECT CAST(row_number() OVER (ORDER BY f1_macro_mean DESC, split_type, feature_set, model_name) AS INTEGER) AS rank,
  split_type, feature_set, model_name, f1_macro_mean, f1_macro_std, roc_auc_ovr_macro_mean, n_seeds
FROM summary ORDER BY rank LIMIT 10"""

SPLIT_LEADERBOARD_SQL = "WITH" + _RUN_KEYS + "," + _SUMMARY + """
SELECT split_type, feature_set, model_name,
  CAST(row_number() OVER (PARTITION BY split_type ORDER BY f1_macro_mean DESC, feature_set, model_name)
       AS INTEGER) AS rank,
  f1_macro_mean, f1_macro_std, accuracy_mean, roc_auc_ovr_macro_mean
FROM summary"""

BEST_PER_MODEL_SQL = "WITH" + _RUN_KEYS + "," + _SUMMARY + """
SELECT split_type, feature_set, model_name, f1_macro_mean, f1_macro_std, roc_auc_ovr_macro_mean
FROM summary
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_macro_mean DESC, split_type, feature_set) = 1"""

TOP_FEATURES_SQL = """
SELECT run_file, CAST(rank AS INTEGER) AS rank, feature, importance FROM (
  SELECT run_file, feature, importance,
    row_number() OVER (PARTITION BY run_file ORDER BY importance DESC, feature) AS rank
  FROM run_importances)
WHERE rank <= 15"""

TOP_CONFUSIONS_SQL = "WITH" + _RUN_KEYS + "," + _LATEST + "," + _SUMMARY + """,
top5 AS (
  SELECT row_number() OVER (ORDER BY f1_macro_mean DESC, split_type, feature_set, model_name) AS rank,
    split_type, feature_set, model_name
  FROM summary ORDER BY rank LIMIT 5
),
picked AS (
  SELECT t.rank, l.run_file, l.seed FROM top5 t JOIN latest l USING (split_type, feature_set, model_name)
),
cells AS (
  SELECT p.rank, p.run_file, p.seed, t.l AS true_label, q.l AS predicted_label
  FROM picked p
  CROSS JOIN (VALUES ('High Yield'), ('Investment Grade High Risk'), ('Investment Grade Low Risk')) t(l)
  CROSS JOIN (VALUES ('High Yield'), ('Investment Grade High Risk'), ('Investment Grade Low Risk')) q(l)
),
counts AS (SELECT run_file, seed, true_label, predicted_label, count(*) AS n FROM run_predictions GROUP BY ALL)
SELECT CAST(c.rank AS INTEGER) AS rank, c.run_file, c.true_label, c.predicted_label,
  CAST(coalesce(n, 0) AS BIGINT) AS n
FROM cells c LEFT JOIN counts USING (run_file, seed, true_label, predicted_label)"""

PROBABILITY_CALIBRATION_SQL = """
WITH once AS (
  SELECT DISTINCT ON (run_file, seed, row_index) * FROM run_predictions
), long AS (
  SELECT run_file, true_label, 'High Yield' AS class_label, prob_high_yield AS p FROM once
  UNION ALL SELECT run_file, true_label, 'Investment Grade High Risk', prob_investment_grade_high_risk FROM once
  UNION ALL SELECT run_file, true_label, 'Investment Grade Low Risk', prob_investment_grade_low_risk FROM once
), ranges AS (
  SELECT run_file, class_label, least(floor(p * 10), 9)::INT AS bin, count(*) AS predictions, avg(p) AS mean_probability,
         avg(CASE WHEN true_label = class_label THEN 1.0 ELSE 0.0 END) AS observed_share
  FROM long WHERE NOT isnan(p) AND p BETWEEN 0 AND 1 GROUP BY ALL
)
SELECT *, round(sum(predictions * abs(mean_probability - observed_share)) OVER class_rows / sum(predictions) OVER class_rows, 9)
         AS calibration_error
FROM ranges WINDOW class_rows AS (PARTITION BY run_file, class_label)
"""
