-- Rows per source, and in all, after each stage.
-- uses: export_posts, engaged_posts
SELECT
    coalesce(source_name, 'all') AS source_name,
    count(*) AS n_loaded,
    count(*) FILTER (engagement_score > 0) AS n_engaged,
    count(*) FILTER (engagement_score > 0 AND engagement_score <= score_cap) AS n_kept
FROM export_posts LEFT JOIN (SELECT DISTINCT platform, score_cap FROM engaged_posts) USING (platform)
GROUP BY ROLLUP (export_posts.source_name)
