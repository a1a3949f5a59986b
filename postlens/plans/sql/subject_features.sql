-- The 20 features of each row of "subjects", which the using file must provide.
SELECT
    subject,
    coalesce(s.platform, 'unknown') AS platform,
    coalesce(s.post_type, 'unknown') AS post_type,
    if(s.post_hour BETWEEN 0 AND 23, ['night', 'morning', 'afternoon', 'evening'][s.post_hour // 6 + 1], 'unknown')
        AS hour_bin,
    coalesce(s.post_hour, 0) AS post_hour,
    coalesce(s.post_weekday, 0) AS post_weekday,
    coalesce(s.is_weekend, 0) AS is_weekend,
    coalesce(s.is_peak_hour, 0) AS is_peak_hour,
    coalesce(s.has_media, 0) AS has_media,
    coalesce(s.is_video, 0) AS is_video,
    coalesce(s.is_paid, 0) AS is_paid,
    coalesce(s.caption_length, 0) AS caption_length,
    coalesce(s.hashtag_count, 0) AS hashtag_count,
    coalesce(s.follower_count, 0) AS follower_count,
    coalesce(s.total_views, 0) AS total_views,
    ln(1 + greatest(s.total_views, 0)::DOUBLE) AS log_total_views,
    ln(1 + greatest(s.follower_count, 0)::DOUBLE) AS log_follower_count,
    ln(1 + greatest(s.caption_length, 0)::DOUBLE) AS log_caption_length,
    coalesce(s.is_video * s.is_peak_hour, 0) AS video_x_peak,
    coalesce(s.is_paid * s.is_weekend, 0) AS paid_x_weekend,
    coalesce(s.has_media * s.hashtag_count, 0) AS media_x_hashtag
FROM subjects AS s
