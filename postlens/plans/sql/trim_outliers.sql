-- Each post with engagement, its platform's cap and whether it stays.
-- uses: engaged_posts
SELECT source_name, post_id, platform, engagement_score, score_cap, engagement_score <= score_cap AS is_kept
FROM engaged_posts
