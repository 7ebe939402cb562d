"""Score changes from ESG features on runs made up for the test."""

from esgcredit.operators.evaluation import esg_uplift
from esgcredit.presets import HIGH_YIELD, LOW_RISK


def _run(date, features, right_by_seed):
    """Ten rows per seed, of which so many are predicted right."""
    name = f"run_{date}_{features}_random_forest_grouped"
    return [(name, seed, row, HIGH_YIELD, HIGH_YIELD if row < right else LOW_RISK, 0.5, 0.25, 0.25)
            for seed, right in enumerate(right_by_seed) for row in range(10)]


def test_uplift_compares_seeds_of_the_newest_runs(spark):
    rows = (_run("2026-01-02", "financial_only", [5, 6, 7]) + _run("2026-01-01", "financial_only", [1, 1, 1])
            + _run("2026-01-02", "esg_financial", [6, 6, 9, 9]) + _run("2026-01-02", "financial_enriched", [5, 5]))
    predictions = spark.createDataFrame(rows, (
        "run_file string, seed int, row_index long, true_label string, predicted_label string, prob_high_yield double, "
        "prob_investment_grade_high_risk double, prob_investment_grade_low_risk double"))
    found = {r.metric: r for r in esg_uplift(predictions).collect()}
    accuracy = found["accuracy"]
    assert (accuracy.base_set, accuracy.esg_set, accuracy.n_seeds) == ("financial_only", "esg_financial", 3)
    assert (accuracy.mean_difference, accuracy.std_difference, accuracy.n_better, accuracy.n_worse) == (0.1, 0.1, 2, 0)
    assert "roc_auc_ovr_macro" not in found  # one class only, so no seed has a value
