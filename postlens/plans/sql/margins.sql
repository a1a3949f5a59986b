-- Each subject's log-odds and probability under each stored model.
-- uses: reached_leaves
SELECT subject, model_name, sum(leaf_value ORDER BY tree_no) AS margin, 1 / (1 + exp(-margin)) AS p_high
FROM reached_leaves
GROUP BY subject, model_name
