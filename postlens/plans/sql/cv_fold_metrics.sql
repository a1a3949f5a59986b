-- The quality of each model in each fold and phase. The AUC is the rank-sum statistic.
-- uses: logged_scores
WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM logged_scores
    WHERE phase IN ('train', 'valid') AND fold IS NOT NULL
    WINDOW rising AS (PARTITION BY model_name, fold, phase ORDER BY p_high)
)
SELECT
    model_name, fold, phase,
    count(*) AS n_scores,
    coalesce(2 * sum(prediction * engagement_class) / nullif(sum(prediction + engagement_class), 0), 0) AS f1,
    avg((prediction = engagement_class)::INT) AS accuracy,
    (sum(mid_rank * engagement_class) - sum(engagement_class) * (sum(engagement_class) + 1) / 2)
        / nullif(sum(engagement_class) * sum(1 - engagement_class), 0) AS auc
FROM ranked
GROUP BY ALL
