-- The archived posts, as subjects for a model.
SELECT post_id AS subject, * FROM labelled_posts
