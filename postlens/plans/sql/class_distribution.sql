-- The size and class balance of each platform and of the whole archive.
WITH counts AS (
    SELECT
        if(grouping(name) = 1, 'total', 'platform') AS grain,
        coalesce(name, 'all') AS platform,
        count(*) AS n_posts,
        count(*) FILTER (engagement_class = 0) AS n_low,
        count(*) FILTER (engagement_class = 1) AS n_high
    FROM (SELECT coalesce(platform, 'unknown') AS name, engagement_class FROM labelled_posts)
    GROUP BY ROLLUP (name)
)
SELECT
    *,
    n_posts / max(n_posts) OVER () AS post_share,
    if(grain = 'total', NULL, row_number() OVER (PARTITION BY grain ORDER BY n_posts DESC, platform))::INT AS size_rank
FROM counts
