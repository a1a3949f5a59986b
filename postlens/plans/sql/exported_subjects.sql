-- The labelled exports, as subjects for a model.
-- uses: kept_posts
SELECT row_number() OVER (ORDER BY kept_posts) AS subject, * FROM kept_posts
