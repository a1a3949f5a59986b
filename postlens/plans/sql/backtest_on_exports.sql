-- The stored model on the labelled exports, per source and month.
-- uses: exported_subjects AS subjects, margins
SELECT
    source_name,
    date_trunc('month', fetched_at)::DATE AS fetch_month,
    count(*) AS n_posts,
    sum(engagement_class)::BIGINT AS n_high,
    sum(prediction)::BIGINT AS n_predicted_high,
    avg(p_high) AS mean_p_high,
    coalesce(2 * sum(prediction * engagement_class) / nullif(sum(prediction + engagement_class), 0), 0) AS f1,
    avg((prediction = engagement_class)::INT) AS accuracy
FROM (SELECT *, (margin > 0)::INT AS prediction FROM margins WHERE model_name = 'full') JOIN subjects USING (subject)
GROUP BY ALL
