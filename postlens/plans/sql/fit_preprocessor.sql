-- The codes, fill values and scales of the whole archive.
-- uses: engineer_features, category_codes
SELECT feature, code, category, row_number() OVER (PARTITION BY feature ORDER BY n_posts DESC, code) = 1 AS is_mode
FROM category_codes
UNION ALL BY NAME
SELECT
    feature, 0 AS code, median(number) AS median_value, avg(number) AS center,
    if(min(number) < max(number), stddev_pop(number), 1) AS spread
FROM (
    UNPIVOT engineer_features ON COLUMNS(* EXCLUDE (post_id, platform, post_type, hour_bin, engagement_class))
    INTO NAME feature VALUE number
)
GROUP BY feature
