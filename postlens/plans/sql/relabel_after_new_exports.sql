-- Each post's class when only the exports from before June 2025 are labelled, and when all are.
-- uses: engaged_posts
WITH loads AS (
    SELECT
        *,
        if(fetched_at < TIMESTAMP '2025-06-01', engagement_score, NULL) AS first_score,
        quantile_cont(first_score, 0.999) OVER (PARTITION BY platform) AS first_cap,
        if(first_score <= first_cap, first_score, NULL) AS old_score,
        if(engagement_score <= score_cap, engagement_score, NULL) AS new_score
    FROM engaged_posts
),
classes AS (
    SELECT
        source_name, post_id, platform, engagement_score,
        (old_score >= median(old_score) OVER (PARTITION BY platform))::INT AS old_class,
        (new_score >= median(new_score) OVER (PARTITION BY platform))::INT AS new_class
    FROM loads
)
SELECT
    *,
    CASE
        WHEN old_class IS NULL THEN 'inserted'
        WHEN new_class IS NULL THEN 'deleted'
        WHEN old_class <> new_class THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM classes
WHERE coalesce(old_class, new_class) IS NOT NULL
