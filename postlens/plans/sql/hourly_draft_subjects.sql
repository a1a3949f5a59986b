-- Each valid draft at each of the 24 hours, as subjects for a model.
-- uses: draft_subjects
SELECT
    * REPLACE (
        request_id::HUGEINT * 24 + tried AS subject,
        tried::INT AS post_hour,
        (tried IN (8, 9, 10, 12, 13, 14, 18, 19, 20, 21, 22))::INT AS is_peak_hour
    ),
    hours.post_hour AS sent_hour
FROM (SELECT *, unnest(range(24)) AS tried FROM draft_subjects) AS hours
