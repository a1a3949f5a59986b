-- For each stored leaf and each feature on its path: the values that pass, and the share of cover that does.
WITH RECURSIVE edges AS (
    SELECT
        child.node_id, parent.node_id AS parent_id, parent.feature_idx, parent.threshold,
        child.node_id = parent.left_id AS is_left, child.cover / parent.cover AS cover_share
    FROM model_nodes AS parent JOIN model_nodes AS child ON child.node_id IN (parent.left_id, parent.right_id)
    WHERE NOT parent.is_leaf
),
ancestry AS (
    SELECT node_id AS leaf_id, model_name, leaf_value, node_id FROM model_nodes WHERE is_leaf
    UNION ALL
    SELECT leaf_id, model_name, leaf_value, parent_id FROM ancestry JOIN edges USING (node_id)
)
SELECT
    model_name, leaf_id, leaf_value, feature_idx,
    coalesce(max(threshold) FILTER (NOT is_left), '-inf'::DOUBLE) AS above,
    coalesce(min(threshold) FILTER (is_left), 'inf'::DOUBLE) AS at_most,
    product(cover_share) AS cover_share,
    1 << (row_number() OVER (PARTITION BY leaf_id ORDER BY feature_idx) - 1) AS flag,
    count(*) OVER (PARTITION BY leaf_id)::INT AS n_players
FROM ancestry JOIN edges USING (node_id)
GROUP BY model_name, leaf_id, leaf_value, feature_idx
