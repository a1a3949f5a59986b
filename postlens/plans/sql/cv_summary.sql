-- Each model's cross-validation means, with the best marked.
-- uses: cv_fold_metrics
WITH models AS (
    SELECT
        model_name,
        (count(*) FILTER (phase = 'valid'))::INT AS n_folds,
        avg(f1) FILTER (phase = 'valid') AS cv_f1_mean,
        stddev_pop(f1) FILTER (phase = 'valid') AS cv_f1_std,
        avg(accuracy) FILTER (phase = 'valid') AS cv_acc_mean,
        avg(auc) FILTER (phase = 'valid') AS cv_roc_mean,
        avg(f1) FILTER (phase = 'train') AS train_f1_mean
    FROM cv_fold_metrics
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (
        ORDER BY
            round(cv_f1_mean, 9) DESC,
            list_position(['logistic', 'forest', 'boosted', 'boosted_subsampled', 'boosted_deep'], model_name),
            model_name
    ) = 1 AS is_best
FROM models
WHERE n_folds > 0
