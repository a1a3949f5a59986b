-- The stored feature columns with gaps filled by the mode or the median.
SELECT
    post_id,
    coalesce(
        platform,
        (SELECT platform FROM labelled_posts GROUP BY 1 ORDER BY count(platform) DESC, 1 LIMIT 1),
        'unknown'
    ) AS platform,
    coalesce(
        post_type,
        (SELECT post_type FROM labelled_posts GROUP BY 1 ORDER BY count(post_type) DESC, 1 LIMIT 1),
        'unknown'
    ) AS post_type,
    coalesce(post_hour, median(post_hour) OVER (), 0)::DOUBLE AS post_hour,
    coalesce(post_weekday, median(post_weekday) OVER (), 0)::DOUBLE AS post_weekday,
    coalesce(is_weekend, median(is_weekend) OVER (), 0)::DOUBLE AS is_weekend,
    coalesce(is_peak_hour, median(is_peak_hour) OVER (), 0)::DOUBLE AS is_peak_hour,
    coalesce(has_media, median(has_media) OVER (), 0)::DOUBLE AS has_media,
    coalesce(is_video, median(is_video) OVER (), 0)::DOUBLE AS is_video,
    coalesce(is_paid, median(is_paid) OVER (), 0)::DOUBLE AS is_paid,
    coalesce(caption_length, median(caption_length) OVER (), 0)::DOUBLE AS caption_length,
    coalesce(hashtag_count, median(hashtag_count) OVER (), 0)::DOUBLE AS hashtag_count,
    coalesce(follower_count, median(follower_count) OVER (), 0)::DOUBLE AS follower_count,
    coalesce(total_views, median(total_views) OVER (), 0)::DOUBLE AS total_views
FROM labelled_posts
