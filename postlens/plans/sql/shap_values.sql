-- Each archived post's margin, split into the base value and 20 Shapley values.
-- uses: predict_posts, attributions
SELECT
    post_id,
    (
        SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
        FROM model_nodes AS leaf JOIN model_nodes AS root ON root.node_id = leaf.root_id
        WHERE leaf.is_leaf AND leaf.model_name = 'full'
    ) AS base_value,
    margin,
    max(shap_value) FILTER (feature = 'platform') AS shap_platform,
    max(shap_value) FILTER (feature = 'post_type') AS shap_post_type,
    max(shap_value) FILTER (feature = 'hour_bin') AS shap_hour_bin,
    max(shap_value) FILTER (feature = 'post_hour') AS shap_post_hour,
    max(shap_value) FILTER (feature = 'post_weekday') AS shap_post_weekday,
    max(shap_value) FILTER (feature = 'is_weekend') AS shap_is_weekend,
    max(shap_value) FILTER (feature = 'is_peak_hour') AS shap_is_peak_hour,
    max(shap_value) FILTER (feature = 'has_media') AS shap_has_media,
    max(shap_value) FILTER (feature = 'is_video') AS shap_is_video,
    max(shap_value) FILTER (feature = 'is_paid') AS shap_is_paid,
    max(shap_value) FILTER (feature = 'caption_length') AS shap_caption_length,
    max(shap_value) FILTER (feature = 'hashtag_count') AS shap_hashtag_count,
    max(shap_value) FILTER (feature = 'follower_count') AS shap_follower_count,
    max(shap_value) FILTER (feature = 'total_views') AS shap_total_views,
    max(shap_value) FILTER (feature = 'log_total_views') AS shap_log_total_views,
    max(shap_value) FILTER (feature = 'log_follower_count') AS shap_log_follower_count,
    max(shap_value) FILTER (feature = 'log_caption_length') AS shap_log_caption_length,
    max(shap_value) FILTER (feature = 'video_x_peak') AS shap_video_x_peak,
    max(shap_value) FILTER (feature = 'paid_x_weekend') AS shap_paid_x_weekend,
    max(shap_value) FILTER (feature = 'media_x_hashtag') AS shap_media_x_hashtag
FROM attributions JOIN predict_posts ON subject = post_id
GROUP BY post_id, margin
