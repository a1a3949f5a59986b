-- The categories of the archive with their codes and counts.
-- uses: engineer_features
SELECT
    feature, category, count(*) AS n_posts,
    (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS code
FROM (UNPIVOT engineer_features ON platform, post_type, hour_bin INTO NAME feature VALUE category)
GROUP BY feature, category
