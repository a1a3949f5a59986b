-- The exported posts with engagement, each with its platform's outlier cap.
-- uses: export_posts
SELECT *, quantile_cont(engagement_score, 0.999) OVER (PARTITION BY platform) AS score_cap
FROM export_posts
WHERE engagement_score > 0
