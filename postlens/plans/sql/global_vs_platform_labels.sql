-- Each platform's HIGH posts under its own median and under the median of all platforms.
-- uses: kept_posts
SELECT
    platform,
    count(*) AS n_posts,
    median_score AS platform_median,
    global_median,
    count(*) FILTER (engagement_class = 1) AS n_high_platform,
    count(*) FILTER (engagement_score >= global_median) AS n_high_global,
    count(*) FILTER (engagement_class <> (engagement_score >= global_median)::INT) AS n_changed
FROM (SELECT *, median(engagement_score) OVER () AS global_median FROM kept_posts)
GROUP BY ALL
