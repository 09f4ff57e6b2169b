-- The leaf that each distinct list of inputs reaches in each tree of its model. The including
-- statement defines to_score (model_name, model_version, inputs).
SELECT model_name, model_version, inputs, list(leaf ORDER BY tree_index) AS leaves,
       sum(leaf) AS score
FROM (
    -- No path has more steps than its tree has splits; a walk that has reached a leaf stays there.
    SELECT model_name, model_version, inputs, tree_index,
           leaf_values[list_reduce(range(len(leaf_values) // 2), lambda node, _: CASE
               WHEN leaf_values[node] IS NOT NULL THEN node
               WHEN inputs[input_nos[node]] <= thresholds[node] THEN lefts[node]
               ELSE rights[node]
           END, 1::BIGINT)] AS leaf
    FROM (SELECT DISTINCT model_name, model_version, inputs FROM to_score)
    JOIN (
        SELECT model_name, model_version, tree_index,
               [n.leaf_value FOR n IN nodes] AS leaf_values,
               [n.input_index + 1 FOR n IN nodes] AS input_nos,
               [n.threshold FOR n IN nodes] AS thresholds,
               [n.left_child + 1 FOR n IN nodes] AS lefts,
               [n.right_child + 1 FOR n IN nodes] AS rights
        FROM model_trees
    ) USING (model_name, model_version)
)
GROUP BY 1, 2, 3
