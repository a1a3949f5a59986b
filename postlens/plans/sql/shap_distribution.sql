-- Each post's attribution and clipped value for the 15 most important features.
-- uses: feature_importance
SELECT
    subject AS post_id, feature, importance_rank, shap_value, encoded_value,
    least(
        greatest(encoded_value, quantile_cont(encoded_value, 0.05) OVER (PARTITION BY feature)),
        quantile_cont(encoded_value, 0.95) OVER (PARTITION BY feature)
    ) AS clipped_value
FROM attributions JOIN feature_importance USING (feature)
WHERE importance_rank <= 15
