-- The ROC-AUC comes from the churners' mean rank, not from the curve.
WITH ranked AS (
    SELECT
        days_since_last_active AS threshold,
        churn,
        count(*) FILTER (churn = 1) OVER downwards AS tp,
        count(*) FILTER (churn = 0) OVER downwards AS fp,
        count(*) FILTER (churn = 1) OVER () - tp AS fn,
        count(*) FILTER (churn = 0) OVER () - fp AS tn,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank
    FROM churn_features
    WINDOW downwards AS (ORDER BY days_since_last_active DESC),
        upwards AS (ORDER BY days_since_last_active)
)
SELECT DISTINCT
    threshold, tp, fp, fn, tn,
    (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    tp / (tp + fp) AS precision_rate,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall_rate,
    2 * tp / (2 * tp + fp + fn) AS f1,
    rank() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best,
    (avg(mid_rank) FILTER (churn = 1) OVER () - (tp + fn + 1) / 2) / nullif(fp + tn, 0) AS roc_auc
FROM ranked
