-- Each archived post's attributions under the stored linear model.
-- uses: archived_subjects AS subjects, encoded_values
WITH effects AS (
    SELECT subject, feature, linear_weight * (encoded_value - avg(encoded_value) OVER (PARTITION BY feature)) AS effect
    FROM encoded_values JOIN model_features USING (feature)
)
SELECT
    subject AS post_id,
    sum(effect) AS margin_shift,
    max(effect) FILTER (feature = 'platform') AS shap_platform,
    max(effect) FILTER (feature = 'post_type') AS shap_post_type,
    max(effect) FILTER (feature = 'hour_bin') AS shap_hour_bin,
    max(effect) FILTER (feature = 'post_hour') AS shap_post_hour,
    max(effect) FILTER (feature = 'post_weekday') AS shap_post_weekday,
    max(effect) FILTER (feature = 'is_weekend') AS shap_is_weekend,
    max(effect) FILTER (feature = 'is_peak_hour') AS shap_is_peak_hour,
    max(effect) FILTER (feature = 'has_media') AS shap_has_media,
    max(effect) FILTER (feature = 'is_video') AS shap_is_video,
    max(effect) FILTER (feature = 'is_paid') AS shap_is_paid,
    max(effect) FILTER (feature = 'caption_length') AS shap_caption_length,
    max(effect) FILTER (feature = 'hashtag_count') AS shap_hashtag_count,
    max(effect) FILTER (feature = 'follower_count') AS shap_follower_count,
    max(effect) FILTER (feature = 'total_views') AS shap_total_views,
    max(effect) FILTER (feature = 'log_total_views') AS shap_log_total_views,
    max(effect) FILTER (feature = 'log_follower_count') AS shap_log_follower_count,
    max(effect) FILTER (feature = 'log_caption_length') AS shap_log_caption_length,
    max(effect) FILTER (feature = 'video_x_peak') AS shap_video_x_peak,
    max(effect) FILTER (feature = 'paid_x_weekend') AS shap_paid_x_weekend,
    max(effect) FILTER (feature = 'media_x_hashtag') AS shap_media_x_hashtag
FROM effects
GROUP BY subject
