-- Each request's ten fields, null where faulty, with the names of the faulty ones.
WITH documents AS (
    SELECT DISTINCT
        request_id,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS draft
    FROM draft_requests
),
rules (place, field, lowest, highest) AS (VALUES
    (1, 'platform', NULL, NULL), (2, 'post_type', NULL, NULL), (3, 'post_hour', 0, 23), (4, 'post_weekday', 1, 7),
    (5, 'has_media', 0, 1), (6, 'is_video', 0, 1), (7, 'is_paid', 0, 1), (8, 'caption_length', 0, 9223372036854775807),
    (9, 'hashtag_count', 0, 9223372036854775807), (10, 'follower_count', 0, 9223372036854775807)
),
fields AS (
    SELECT
        request_id, draft, place, field,
        CASE
            WHEN lowest IS NULL THEN if(json_type(draft, field) = 'VARCHAR', nullif(draft ->> field, ''), NULL)
            WHEN json_type(draft, field) IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(draft ->> field AS BIGINT) BETWEEN lowest AND highest THEN draft ->> field
        END AS good
    FROM (SELECT *, unnest(range(1, 11)) AS place FROM documents) JOIN rules USING (place)
),
checked AS (
    SELECT
        request_id,
        if(draft IS NULL, 'payload', string_agg(field, ',' ORDER BY place) FILTER (good IS NULL)) AS errors,
        map(list(field), list(good)) AS f
    FROM fields
    GROUP BY request_id, draft
)
SELECT
    request_id,
    errors IS NULL AS is_valid,
    errors,
    f['platform'] AS platform,
    f['post_type'] AS post_type,
    f['post_hour']::INT AS post_hour,
    f['post_weekday']::INT AS post_weekday,
    f['has_media']::INT AS has_media,
    f['is_video']::INT AS is_video,
    f['is_paid']::INT AS is_paid,
    f['caption_length']::BIGINT AS caption_length,
    f['hashtag_count']::BIGINT AS hashtag_count,
    f['follower_count']::BIGINT AS follower_count,
    (post_weekday >= 6)::INT AS is_weekend,
    (post_hour IN (8, 9, 10, 12, 13, 14, 18, 19, 20, 21, 22))::INT AS is_peak_hour
FROM checked
