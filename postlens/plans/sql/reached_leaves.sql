-- The leaf value that each subject reaches in each stored tree, found by walking down from the root.
-- uses: encoded_values
WITH RECURSIVE walk AS (
    SELECT subject, unnest((SELECT list(DISTINCT root_id) FROM model_nodes)) AS node_id FROM subjects
    UNION ALL
    SELECT subject, if(encoded_value <= threshold, left_id, right_id)
    FROM walk JOIN model_nodes USING (node_id) JOIN encoded_values USING (subject, feature_idx)
)
SELECT subject, model_name, tree_no, leaf_value FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf
