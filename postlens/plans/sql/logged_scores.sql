-- Each usable logged score once, with its post's class and platform.
SELECT DISTINCT
    score_id, model_name, phase, fold, p_high, (p_high > 0.5)::INT AS prediction,
    engagement_class, coalesce(platform, 'unknown') AS platform
FROM score_log JOIN labelled_posts USING (post_id)
WHERE p_high BETWEEN 0 AND 1
