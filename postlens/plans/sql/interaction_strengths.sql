-- How strongly each other feature interacts with each of the features that are charted.
-- uses: archived_subjects AS subjects, attributions
WITH runs AS (
    SELECT
        subject, feature, shap_value AS effect,
        (row_number() OVER (PARTITION BY feature ORDER BY encoded_value, subject) - 1)
            // least(50, greatest(1, count(*) OVER (PARTITION BY feature) // 10)) AS run
    FROM attributions
    WHERE feature IN ('post_hour', 'log_total_views', 'total_views', 'platform')
),
correlations AS (
    SELECT
        runs.feature, other.feature AS partner, feature_idx, run,
        if(
            max(effect) - min(effect) < 1e-9 OR max(encoded_value) - min(encoded_value) < 1e-9,
            0,
            abs(corr(effect, encoded_value))
        ) AS size
    FROM runs JOIN encoded_values AS other USING (subject)
    WHERE runs.feature <> other.feature
    GROUP BY ALL
)
SELECT
    feature, partner, sum(size) AS strength,
    row_number() OVER (PARTITION BY feature ORDER BY round(strength, 6) DESC, feature_idx) = 1 AS is_chosen
FROM correlations
GROUP BY feature, partner, feature_idx
