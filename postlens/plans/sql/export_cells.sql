-- Every cell of the five export tables, read as text, as a number and as a time.
WITH export_rows AS (
    SELECT 'facebook' AS source_name, 'facebook_posts' AS table_name, * EXCLUDE (message) FROM facebook_posts
    UNION ALL BY NAME
    SELECT 'tiktok' AS source_name, 'tiktok_videos' AS table_name, * EXCLUDE (transcript) FROM tiktok_videos
    UNION ALL BY NAME
    SELECT 'twitter' AS source_name, 'twitter_tweets' AS table_name, * EXCLUDE (tweet_text) FROM twitter_tweets
    UNION ALL BY NAME
    SELECT 'youtube' AS source_name, 'youtube_videos' AS table_name, * EXCLUDE (title) FROM youtube_videos
    UNION ALL BY NAME
    SELECT 'trending' AS source_name, 'trending_videos' AS table_name, * EXCLUDE (title) FROM trending_videos
),
cells AS (
    FROM (SELECT row_number() OVER () AS row_no, * FROM export_rows)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (
            COLUMNS(* EXCLUDE (row_no, source_name, table_name, post_id, account_id, fetched_at, country))
        )
    )
)
SELECT
    * EXCLUDE (cell),
    CASE WHEN cell NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#NA', '#N/A',
        '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ) THEN cell END AS as_text,
    CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND abs(TRY_CAST(cell AS DOUBLE)) < 1e15
    THEN TRY_CAST(cell AS DOUBLE) END AS as_number,
    CASE WHEN regexp_full_match(
        cell, ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)? *'
    ) THEN
        TRY_CAST(trim(cell)[:19] AS TIMESTAMP) - to_minutes(coalesce(
            TRY_CAST(regexp_extract(cell, '([+-])\d\d:\d\d *$', 1) || '1' AS INTEGER)
            * (60 * TRY_CAST(regexp_extract(cell, '[+-](\d\d):\d\d *$', 1) AS INTEGER)
                + TRY_CAST(trim(cell)[-2:] AS INTEGER)),
            0
        ))
    END AS as_time
FROM cells
