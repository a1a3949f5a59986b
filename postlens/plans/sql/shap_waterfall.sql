-- Twelve bars from the base value to each post's margin.
-- uses: shap_values
WITH bars AS (
    SELECT
        *,
        least(row_number() OVER (PARTITION BY subject ORDER BY round(abs(shap_value), 9) DESC, feature_idx), 12)::INT
            AS bar_no
    FROM attributions
)
SELECT
    post_id,
    bar_no,
    engagement_class,
    if(bar_no = 12, 'other', any_value(feature)) AS feature,
    if(bar_no = 12, NULL, any_value(encoded_value)) AS encoded_value,
    sum(shap_value) AS contribution,
    base_value + sum(contribution) OVER (PARTITION BY post_id ORDER BY bar_no) AS running_margin,
    post_id = min(post_id) OVER (PARTITION BY engagement_class) AS is_exemplar
FROM bars JOIN subjects USING (subject) JOIN shap_values USING (post_id)
GROUP BY post_id, bar_no, engagement_class, base_value
