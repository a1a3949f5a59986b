-- The exported posts that stay after the trim, each with its platform's median and its class.
-- uses: engaged_posts
SELECT
    *,
    median(engagement_score) OVER (PARTITION BY platform) AS median_score,
    (engagement_score >= median_score)::INT AS engagement_class
FROM engaged_posts
WHERE engagement_score <= score_cap
