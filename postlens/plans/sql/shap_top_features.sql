-- The five features that matter most for each platform and true class.
-- uses: engineer_features, attributions
SELECT
    platform,
    engagement_class,
    (row_number() OVER (
        PARTITION BY platform, engagement_class ORDER BY round(avg(abs(shap_value)), 9) DESC, feature_idx
    ))::INT AS importance_rank,
    feature,
    avg(abs(shap_value)) AS mean_abs_shap,
    avg(shap_value) AS mean_shap
FROM attributions JOIN engineer_features ON subject = post_id
GROUP BY platform, engagement_class, feature_idx, feature
QUALIFY importance_rank <= 5
