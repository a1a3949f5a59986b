-- The two features with the largest effect on each valid draft.
-- uses: draft_subjects AS subjects, margins, attributions
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY subject ORDER BY round(abs(draft_shap_value), 9) DESC, feature_idx) AS place
    FROM attributions
    WHERE feature NOT IN ('total_views', 'log_total_views')
)
SELECT
    subject AS request_id,
    margin,
    max(feature) FILTER (place = 1) AS driver_1,
    max(draft_shap_value) FILTER (place = 1) AS value_1,
    max(feature) FILTER (place = 2) AS driver_2,
    max(draft_shap_value) FILTER (place = 2) AS value_2
FROM ranked JOIN margins USING (subject)
WHERE model_name = 'draft'
GROUP BY ALL
