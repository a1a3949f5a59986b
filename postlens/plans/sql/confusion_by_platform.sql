-- Confusion counts and F1 of each model's test scores on each platform.
-- uses: logged_scores
SELECT
    model_name,
    platform,
    count(*) FILTER (prediction = 1 AND engagement_class = 1) AS tp,
    count(*) FILTER (prediction = 1 AND engagement_class = 0) AS fp,
    count(*) FILTER (prediction = 0 AND engagement_class = 1) AS fn,
    count(*) FILTER (prediction = 0 AND engagement_class = 0) AS tn,
    coalesce(2 * sum(prediction * engagement_class) / nullif(sum(prediction + engagement_class), 0), 0) AS f1
FROM logged_scores
WHERE phase = 'test'
GROUP BY ALL
