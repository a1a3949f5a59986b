-- The categories of valid drafts with their codes in the archive.
-- uses: validate_requests, category_codes
WITH drafts AS (
    SELECT platform, post_type, ['night', 'morning', 'afternoon', 'evening'][post_hour // 6 + 1] AS hour_bin
    FROM validate_requests
    WHERE is_valid
)
SELECT feature, category, coalesce(code, -1) AS code, count(*) AS n_drafts, coalesce(n_posts, 0) AS n_posts
FROM (UNPIVOT drafts ON platform, post_type, hour_bin INTO NAME feature VALUE category)
LEFT JOIN category_codes USING (feature, category)
GROUP BY ALL
