-- The mean absolute Shapley value of each feature over the archive.
-- uses: archived_subjects AS subjects, attributions
SELECT
    feature_idx,
    feature,
    count(*) AS n_posts,
    avg(abs(shap_value)) AS mean_abs_shap,
    (row_number() OVER (ORDER BY round(mean_abs_shap, 9) DESC, feature_idx))::INT AS importance_rank
FROM attributions
GROUP BY feature_idx, feature
