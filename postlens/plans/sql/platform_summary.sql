-- Each platform's cap, median and class counts.
-- uses: kept_posts
SELECT
    platform,
    score_cap,
    median_score,
    count(*) FILTER (engagement_class = 0) AS n_low,
    count(*) FILTER (engagement_class = 1) AS n_high
FROM kept_posts
GROUP BY ALL
