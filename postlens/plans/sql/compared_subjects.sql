-- The archive, the labelled exports and the valid drafts as subjects, each named by its population.
-- uses: kept_posts, draft_subjects
SELECT 'training' AS subject, * FROM labelled_posts
UNION ALL BY NAME SELECT 'exports' AS subject, * FROM kept_posts
UNION ALL BY NAME SELECT * REPLACE ('drafts' AS subject) FROM draft_subjects
