"""Churn model evaluation: classification metrics, probability calibration and score drift."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmill.functions.sql import exprs, alias_exprs
from watchmill.toolkit.frames import union_all, with_global_aggregates
from watchmill.toolkit.ranking import with_running_totals, materialize_range_buckets

DEFAULT_THRESHOLD = 0.5
DRIFT_BINS = 10

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")
METRIC_EXPRS = {
    "accuracy": "(tp + tn) / (tp + fp + fn + tn)",
    "precision_rate": "tp / (tp + fp)",
    "recall_rate": "coalesce(try_divide(tp, tp + fn), 0)",
    "f1": "2 * tp / (2 * tp + fp + fn)",
}
BEST_F1_SORT_KEY = "struct(f1, -threshold)"
# Mann-Whitney form: for each non-churner, count the higher-scoring churners, with ties as half.
ROC_AUC = (
    "try_divide(sum(others * (tp - churners / 2)), max(double(tp + fn) * (fp + tn)))"
)


def compute_threshold_curve(users: DataFrame, score_col: str) -> DataFrame:
    """Return confusion counts and metrics per distinct score, with a best-F1 flag and ROC-AUC."""
    curve = _metrics_by_threshold(users, score_col)
    with_summary = with_global_aggregates(
        curve, curve, best=f"max_by(threshold, {BEST_F1_SORT_KEY})", roc_auc=ROC_AUC
    )
    return with_summary.selectExpr(
        "threshold",
        *CONFUSION_COUNTS,
        *METRIC_EXPRS,
        "threshold = best AS is_best",
        "roc_auc",
    )


def evaluate(scored: DataFrame, holdout_filter: str = "is_test") -> DataFrame:
    """Return one row with the best-F1 threshold on the holdout set and its metrics."""
    best = _metrics_by_threshold(
        scored.filter(holdout_filter), "probability"
    ).selectExpr(
        f"max_by(struct(threshold, {', '.join([*CONFUSION_COUNTS, *METRIC_EXPRS])}), {BEST_F1_SORT_KEY}) AS best",
        f"{ROC_AUC} AS roc_auc",
    )
    return with_global_aggregates(
        best, scored, user_count="count(*)", churn_rate="avg(churn)"
    ).selectExpr(
        "user_count",
        "churn_rate",
        "coalesce(best.tp + best.fp + best.fn + best.tn, 0) AS test_users",
        f"coalesce(best.threshold, {DEFAULT_THRESHOLD}D) AS threshold",
        *(
            f"coalesce(best.{name}, 0) AS {name}"
            for name in (*CONFUSION_COUNTS, *METRIC_EXPRS)
        ),
        "roc_auc",
    )


def select_campaign_targets(
    scored: DataFrame, min_precision: float, top_percent: float
) -> DataFrame:
    """Flag retention campaign targets by minimum precision and by top-k budget.

    ``threshold`` is the lowest score whose test set precision is at least ``min_precision``,
    or null if there is none. ``in_top_k`` marks the highest-risk ``top_percent``, rounded up.
    """
    if not (0 <= min_precision <= 1 and 0 <= top_percent <= 100):
        raise ValueError(
            "min_precision must be from 0 to 1, and top_percent from 0 to 100"
        )
    order = [F.desc("churn_probability"), "user_id"]
    users = materialize_range_buckets(scored, order)
    curve = _metrics_by_threshold(users.filter("is_test"), "churn_probability")
    eligible_thresholds = curve.filter(f"tp >= {min_precision} * (tp + fp)")
    ranked = with_running_totals(users, order, {"risk_rank": "1"})
    min_threshold = "min(struct(threshold, precision_rate, recall_rate))"
    return with_global_aggregates(
        ranked, eligible_thresholds, chosen=min_threshold
    ).selectExpr(
        *scored.columns,
        "chosen.threshold",
        "chosen.precision_rate AS test_precision",
        "chosen.recall_rate AS test_recall",
        "coalesce(churn_probability >= chosen.threshold, false) AS meets_threshold",
        "risk_rank",
        f"(risk_rank - 1) * 100 < risk_rank_total * {top_percent} AS in_top_k",
    )


def calibrate(scored: DataFrame) -> DataFrame:
    """Add ``calibrated_probability``, fitted to the churn rates observed in the test set.

    With balanced class weights, scores rank well but are not true probabilities. Isotonic
    regression calibrates them using one point per 5-decimal score, regardless of the user count.
    """
    observed_rates = (
        scored.filter("is_test")
        .groupBy("churn_probability")
        .agg(*exprs("avg(churn) AS label", "double(count(*)) AS users"))
    )
    calibrator = IsotonicRegression(
        featuresCol="churn_probability",
        weightCol="users",
        predictionCol="calibrated_probability",
    ).fit(observed_rates)
    if len(calibrator.boundaries) == 0:
        return scored.selectExpr("*", "double(NULL) AS calibrated_probability")
    return calibrator.transform(scored)


def compute_score_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two score distributions over ten equal-width bins, including empty bins."""
    bin_index = f"int(floor(CAST(churn_probability AS DECIMAL(6,5)) * {DRIFT_BINS}))"
    bin_expr = f"least({bin_index}, {DRIFT_BINS - 1}) AS score_band"
    binned = [
        baseline.sparkSession.range(DRIFT_BINS).selectExpr("int(id) AS score_band"),
        baseline.selectExpr(bin_expr, "false AS is_current"),
        current.selectExpr(bin_expr, "true AS is_current"),
    ]
    count_exprs = (
        "count_if(NOT is_current) AS earlier_users",
        "count_if(is_current) AS current_users",
    )
    return (
        union_all(binned)
        .groupBy("score_band")
        .agg(*exprs(*count_exprs))
        .selectExpr(
            "score_band",
            "sum(earlier_users) OVER () AS earlier_total",
            "sum(current_users) OVER () AS current_total",
            "earlier_users",
            "current_users",
        )
        .selectExpr(
            "*",
            "try_divide(earlier_users, earlier_total) AS earlier_share",
            "try_divide(current_users, current_total) AS current_share",
        )
        .selectExpr("*", "current_share - earlier_share AS share_change")
    )


def _metrics_by_threshold(users: DataFrame, score_col: str) -> DataFrame:
    """Compute metrics for each distinct score, predicting churn at or above that threshold."""
    order = [F.desc("threshold")]
    class_counts = users.groupBy(*exprs(f"{score_col} AS threshold")).agg(
        *exprs("count_if(churn = 1) AS churners", "count_if(churn = 0) AS others")
    )
    cumulative_counts = with_running_totals(
        materialize_range_buckets(class_counts, order),
        order,
        {"tp": "churners", "fp": "others"},
    )
    confusion_counts = cumulative_counts.selectExpr(
        "*", "tp_total - tp AS fn", "fp_total - fp AS tn"
    )
    return confusion_counts.selectExpr("*", *alias_exprs(METRIC_EXPRS))
