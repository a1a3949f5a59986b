-- The observed and predicted share of HIGH per platform and hour, and the effect credited to the hour.
-- uses: engineer_features, predict_posts, shap_values
SELECT
    platform,
    post_hour,
    count(*) AS n_posts,
    avg(engagement_class) AS high_share,
    avg(p_high) AS mean_p_high,
    avg(shap_hour_bin + shap_post_hour + shap_is_peak_hour + shap_video_x_peak) AS mean_hour_effect
FROM engineer_features JOIN predict_posts USING (post_id) JOIN shap_values USING (post_id)
GROUP BY ALL
