-- Requests, rejections, predicted classes and mean confidence for each hour.
-- uses: draft_subjects AS subjects, margins
SELECT
    received_at::DATE AS received_on,
    hour(received_at)::INT AS received_hour,
    count(*) AS n_requests,
    count(*) - count(p_high) AS n_rejected,
    count(*) FILTER (p_high > 0.5) AS n_high,
    count(*) FILTER (p_high <= 0.5) AS n_low,
    avg(greatest(p_high, 1 - p_high)) AS mean_confidence
FROM (SELECT DISTINCT request_id, received_at FROM draft_requests)
LEFT JOIN margins ON subject = request_id AND model_name = 'draft'
GROUP BY ALL
