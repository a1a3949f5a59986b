-- Each valid draft's chance at the hour it was sent with and at its best hour.
-- uses: hourly_draft_subjects AS subjects, margins
SELECT
    request_id,
    sent_hour AS post_hour,
    max(m.p_high) FILTER (s.post_hour = sent_hour) OVER (PARTITION BY request_id) AS p_high,
    s.post_hour AS best_hour,
    m.p_high AS best_p_high
FROM subjects AS s JOIN margins AS m USING (subject)
WHERE model_name = 'draft'
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY round(margin, 9) DESC, s.post_hour <> sent_hour, s.post_hour
) = 1
