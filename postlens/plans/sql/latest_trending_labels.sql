-- Each trending video's newest listing against the median of all videos.
-- uses: export_posts, platform_summary
SELECT
    post_id,
    count(*) OVER (PARTITION BY post_id) AS n_listings,
    fetched_at::DATE AS last_fetched_on,
    engagement_score,
    if(engagement_score > 0, (engagement_score >= median_score)::INT, NULL) AS engagement_class
FROM export_posts LEFT JOIN platform_summary USING (platform)
WHERE source_name = 'trending'
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, engagement_score DESC) = 1
