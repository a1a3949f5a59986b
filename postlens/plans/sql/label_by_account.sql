-- Each kept post against the median of its own account.
-- uses: kept_posts
SELECT
    source_name, post_id, platform, account_id, engagement_score,
    median(engagement_score) OVER (PARTITION BY platform, account_id) AS account_median,
    (engagement_score >= account_median)::INT AS account_class
FROM kept_posts
