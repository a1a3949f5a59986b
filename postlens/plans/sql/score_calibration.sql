-- Stated probabilities against the observed share of HIGH, in ten bins, for the stored and the logged models.
-- uses: archived_subjects AS subjects, margins, logged_scores
WITH scores AS (
    SELECT 'stored' AS origin, model_name, p_high, engagement_class FROM margins JOIN subjects USING (subject)
    UNION ALL
    SELECT 'logged', model_name, p_high, engagement_class FROM logged_scores WHERE phase = 'test'
)
SELECT
    origin, model_name, least(floor(round(10 * p_high, 9)), 9)::INT AS bin_no, count(*) AS n_scores,
    avg(p_high) AS mean_p_high, avg(engagement_class) AS high_share,
    sum(abs(sum(p_high - engagement_class))) OVER model / sum(count(*)) OVER model AS calibration_error,
    sum(sum((p_high - engagement_class) ** 2)) OVER model / sum(count(*)) OVER model AS brier_score
FROM scores
GROUP BY 1, 2, 3
WINDOW model AS (PARTITION BY origin, model_name)
