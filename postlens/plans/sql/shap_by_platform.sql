-- The mean absolute attribution of the first twelve number features on each platform.
-- uses: archived_subjects AS subjects, attributions
SELECT platform, feature, count(*) AS n_posts, avg(abs(shap_value)) AS mean_abs_shap
FROM attributions JOIN subject_features USING (subject)
WHERE feature_idx BETWEEN 3 AND 14
GROUP BY ALL
