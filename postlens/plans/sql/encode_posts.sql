-- Each archived post under the stored preprocessor.
-- uses: archived_subjects AS subjects, encoded_values
SELECT
    subject AS post_id,
    max(encoded_value) FILTER (feature = 'platform') AS platform,
    max(encoded_value) FILTER (feature = 'post_type') AS post_type,
    max(encoded_value) FILTER (feature = 'hour_bin') AS hour_bin,
    max(encoded_value) FILTER (feature = 'post_hour') AS post_hour,
    max(encoded_value) FILTER (feature = 'post_weekday') AS post_weekday,
    max(encoded_value) FILTER (feature = 'is_weekend') AS is_weekend,
    max(encoded_value) FILTER (feature = 'is_peak_hour') AS is_peak_hour,
    max(encoded_value) FILTER (feature = 'has_media') AS has_media,
    max(encoded_value) FILTER (feature = 'is_video') AS is_video,
    max(encoded_value) FILTER (feature = 'is_paid') AS is_paid,
    max(encoded_value) FILTER (feature = 'caption_length') AS caption_length,
    max(encoded_value) FILTER (feature = 'hashtag_count') AS hashtag_count,
    max(encoded_value) FILTER (feature = 'follower_count') AS follower_count,
    max(encoded_value) FILTER (feature = 'total_views') AS total_views,
    max(encoded_value) FILTER (feature = 'log_total_views') AS log_total_views,
    max(encoded_value) FILTER (feature = 'log_follower_count') AS log_follower_count,
    max(encoded_value) FILTER (feature = 'log_caption_length') AS log_caption_length,
    max(encoded_value) FILTER (feature = 'video_x_peak') AS video_x_peak,
    max(encoded_value) FILTER (feature = 'paid_x_weekend') AS paid_x_weekend,
    max(encoded_value) FILTER (feature = 'media_x_hashtag') AS media_x_hashtag
FROM encoded_values
GROUP BY subject
