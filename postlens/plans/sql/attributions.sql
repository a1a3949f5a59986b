-- Each subject's Shapley values under each stored model, by the definition: a weighted sum over all coalitions.
-- A leaf is a game among the features on its path, and a subject enters it only through which of them it passes.
-- uses: encoded_values, leaf_paths
WITH coalitions AS (
    SELECT leaf_id, known, any_value(leaf_value) * product(if(known & flag = 0, cover_share, 1)) AS worth
    FROM (SELECT *, unnest(range(1 << n_players)) AS known FROM leaf_paths)
    GROUP BY leaf_id, known
),
terms AS (
    SELECT
        model_name, leaf_id, feature_idx, passed,
        sum(
            worth * if(known & flag = 0, -1, 1)
            * factorial(bit_count(known & ~flag)) * factorial(n_players - 1 - bit_count(known & ~flag))
            / factorial(n_players)
        ) AS term
    FROM (SELECT *, unnest(range(1 << n_players)) AS passed FROM leaf_paths) JOIN coalitions USING (leaf_id)
    WHERE known & passed = known
    GROUP BY ALL
),
passes AS (
    SELECT subject, leaf_id, bit_or(if(encoded_value > above AND encoded_value <= at_most, flag, 0)) AS passed
    FROM encoded_values JOIN leaf_paths USING (feature_idx)
    GROUP BY ALL
),
sums AS (
    SELECT
        subject, feature_idx,
        sum(term) FILTER (model_name = 'full') AS full_sum,
        sum(term) FILTER (model_name = 'draft') AS draft_sum
    FROM passes JOIN terms USING (leaf_id, passed)
    GROUP BY ALL
)
SELECT encoded_values.*, coalesce(full_sum, 0) AS shap_value, coalesce(draft_sum, 0) AS draft_shap_value
FROM encoded_values LEFT JOIN sums USING (subject, feature_idx)
