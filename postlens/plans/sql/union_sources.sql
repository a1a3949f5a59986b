-- The posts of all five sources.
-- uses: export_posts
SELECT * EXCLUDE (account_id, fetched_at, country) FROM export_posts
