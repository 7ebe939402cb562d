"""Index of the reference SQL kept beside each job, by job name."""

from __future__ import annotations

from esgcredit.operators import evaluation_sql as ev
from esgcredit.operators import linking_sql as ln
from esgcredit.operators import statements_sql as st


def oracle_queries() -> dict[str, str]:
    return {
        "latest_statement": st.LATEST_STATEMENT_SQL,
        "statement_items": st.STATEMENT_ITEMS_SQL,
        "financial_ratios": st.FINANCIAL_RATIOS_SQL,
        "link_scores": ln.LINK_SCORES_SQL,
        "latest_run_scan": ev.LATEST_RUN_SCAN_SQL,
        "classification_metrics": ev.CLASSIFICATION_METRICS_SQL,
        "roc_auc_ovr": ev.ROC_AUC_OVR_SQL,
        "probability_calibration": ev.PROBABILITY_CALIBRATION_SQL,
        "confusion_matrix": ev.CONFUSION_MATRIX_SQL,
        "seed_summary": ev.SEED_SUMMARY_SQL,
        "reclassification": ev.RECLASSIFICATION_SQL,
        "reclassification_summary": ev.RECLASSIFICATION_SUMMARY_SQL,
        "metric_matrix": ev.METRIC_MATRIX_SQL,
        "top_runs": ev.TOP_RUNS_SQL,
        "top_configurations": ev.TOP_CONFIGURATIONS_SQL,
        "split_leaderboard": ev.SPLIT_LEADERBOARD_SQL,
        "best_per_model": ev.BEST_PER_MODEL_SQL,
        "top_features": ev.TOP_FEATURES_SQL,
        "top_confusions": ev.TOP_CONFUSIONS_SQL,
    }
