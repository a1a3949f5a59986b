-- How many cells of each number or time column are missing, parsed or junk.
-- uses: export_cells
WITH checked AS (
    SELECT source_name, unnest(names) AS column_name
    FROM (VALUES
        ('facebook', ['post_hour', 'post_weekday', 'paid', 'page_total_likes', 'like_count', 'comment_count',
            'share_count', 'total_reach']),
        ('tiktok', ['video_duration_sec', 'video_like_count', 'video_comment_count', 'video_share_count',
            'video_view_count']),
        ('twitter', ['word_count', 'followers', 'like_count', 'reply_count', 'retweet_count']),
        ('youtube', ['publish_time', 'like_count', 'comment_count', 'view_count']),
        ('trending', ['publish_time', 'like_count', 'comment_count', 'view_count'])
    ) AS layouts (source_name, names)
)
SELECT
    table_name,
    column_name,
    count(*) AS n_rows,
    count(*) - count(as_text) AS n_missing,
    if(column_name = 'publish_time', count(as_time), count(as_number)) AS n_parsed,
    n_rows - n_missing - n_parsed AS n_junk,
    count(*) FILTER (column_name <> 'publish_time' AND as_number < 0) AS n_negative,
    count(*) FILTER (column_name <> 'publish_time' AND as_number <> trunc(as_number)) AS n_fractional
FROM export_cells JOIN checked USING (source_name, column_name)
GROUP BY table_name, column_name
