-- Precision, recall, F1 and support of each class in each model's test scores, with their averages.
-- uses: logged_scores
WITH classes AS (
    SELECT
        model_name,
        target::VARCHAR AS report_line,
        coalesce(avg((engagement_class = target)::INT) FILTER (prediction = target), 0) AS precision_score,
        coalesce(avg((prediction = target)::INT) FILTER (engagement_class = target), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1,
        count(*) FILTER (engagement_class = target) AS support
    FROM (SELECT *, unnest([0, 1]) AS target FROM logged_scores WHERE phase = 'test')
    GROUP BY model_name, target
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg((prediction = engagement_class)::INT), count(*)
FROM logged_scores WHERE phase = 'test' GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT
    model_name, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
