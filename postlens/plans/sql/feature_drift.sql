-- How far each feature of the exports and the drafts lies from the training rows of the same platform.
-- uses: compared_subjects AS subjects, subject_features
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM subject_features)
    ON COLUMNS(* EXCLUDE (subject, platform)) INTO NAME feature VALUE raw
),
counts AS (
    SELECT
        population, platform, feature, feature IN ('post_type', 'hour_bin') AS is_category,
        count_if(subject = population) AS fresh, count_if(subject = 'training') AS known,
        sum(fresh) OVER whole AS n_rows, sum(known) OVER whole AS n_training,
        sum(fresh) OVER rising AS fresh_through, sum(known) OVER rising AS known_through
    FROM (SELECT *, unnest(if(subject = 'training', ['exports', 'drafts'], [subject])) AS population FROM cells)
    WHERE population = 'exports' OR feature NOT LIKE '%total_views'
    GROUP BY population, platform, feature, raw
    WINDOW whole AS (PARTITION BY population, platform, feature), rising AS (whole ORDER BY TRY_CAST(raw AS DOUBLE))
)
SELECT
    population, platform, feature, n_rows::BIGINT AS n_rows, n_training::BIGINT AS n_training,
    CASE
        WHEN n_training = 0 THEN NULL
        WHEN is_category THEN sum(abs(fresh / n_rows - known / n_training)) / 2
        ELSE max(abs(fresh_through / n_rows - known_through / n_training))
    END AS distance,
    sum(if(known = 0 AND (is_category OR known_through IN (0, n_training)), fresh, 0))::BIGINT AS n_outside
FROM counts
WHERE n_rows > 0
GROUP BY population, platform, feature, is_category, n_rows, n_training
