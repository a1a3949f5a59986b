-- The labelled post table.
-- uses: kept_posts
SELECT * EXCLUDE (account_id, fetched_at, country, engagement_score, score_cap, median_score) FROM kept_posts
