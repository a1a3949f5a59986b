-- Every export row in the common post layout, with where it came from.
-- uses: export_cells
WITH records AS (
    SELECT
        row_no, source_name, post_id, account_id, fetched_at, country,
        map(list(column_name), list(as_text)) AS t,
        map(list(column_name), list(trunc(as_number)::BIGINT)) AS n,
        max(as_time) FILTER (column_name = 'publish_time') AS published
    FROM export_cells
    GROUP BY ALL
),
described AS (
    SELECT
        *,
        CASE source_name
            WHEN 'facebook' THEN if(t['post_kind'] IN ('Photo', 'Video', 'Link'), t['post_kind'], 'Text')
            WHEN 'twitter' THEN CASE
                WHEN t['content_type'] ILIKE '%video%' THEN 'Video'
                WHEN t['content_type'] ILIKE '%photo%' OR t['content_type'] ILIKE '%image%' THEN 'Photo'
                ELSE 'Text'
            END
            ELSE 'Video'
        END AS post_type,
        CASE source_name
            WHEN 'facebook' THEN TRY_CAST(n['post_hour'] AS INTEGER)
            WHEN 'twitter' THEN if(t['time_label'] NOT ILIKE '%non%', 10, NULL)
            ELSE hour(published)
        END AS known_hour,
        CASE source_name
            WHEN 'facebook' THEN TRY_CAST(n['post_weekday'] AS INTEGER)
            WHEN 'twitter' THEN if(t['day_label'] ILIKE '%weekend%', 6, 2)
            ELSE isodow(published)
        END AS known_weekday
    FROM records
)
SELECT
    source_name, post_id, account_id, fetched_at, country,
    if(source_name = 'trending', 'youtube', source_name) AS platform,
    post_type,
    coalesce(known_hour, CASE source_name WHEN 'facebook' THEN 12 WHEN 'twitter' THEN 20 ELSE 0 END)::INT AS post_hour,
    coalesce(known_weekday, if(source_name = 'tiktok', 0, 1))::INT AS post_weekday,
    if(known_weekday IN (0, 6, 7), 1, 0) AS is_weekend,
    if(known_hour IN (8, 9, 10, 12, 13, 14, 18, 19, 20, 21, 22), 1, 0) AS is_peak_hour,
    if(post_type IN ('Photo', 'Video'), 1, 0) AS has_media,
    if(post_type = 'Video', 1, 0) AS is_video,
    coalesce(TRY_CAST(n['paid'] AS INTEGER), 0) AS is_paid,
    coalesce(n['video_duration_sec'], n['word_count'], 0) AS caption_length,
    if(t['tags'] <> '[none]', len(string_split(t['tags'], '|')), 0) AS hashtag_count,
    coalesce(n['page_total_likes'], n['followers'], if(t['verified_status'] ILIKE 'verified', 1, 0)) AS follower_count,
    coalesce(n['like_count'], n['video_like_count'], 0) AS total_likes,
    coalesce(n['comment_count'], n['video_comment_count'], n['reply_count'], 0) AS total_comments,
    coalesce(n['share_count'], n['video_share_count'], n['retweet_count'], 0) AS total_shares,
    coalesce(n['total_reach'], n['video_view_count'], n['view_count'], 0) AS total_views,
    total_likes + total_comments + total_shares AS engagement_score
FROM described
