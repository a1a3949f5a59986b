-- Page metrics as posts.
-- uses: export_posts
SELECT * EXCLUDE (source_name, account_id, fetched_at, country) FROM export_posts WHERE source_name = 'facebook'
