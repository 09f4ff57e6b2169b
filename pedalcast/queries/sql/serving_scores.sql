-- The complete feature rows with the serving model's leaves and score.
WITH to_score AS (
    SELECT *, 'demand_full' AS model_name, 1 AS model_version FROM ${complete_features}
)
SELECT to_score.*, leaves, score FROM to_score JOIN ${reached_leaves} USING (inputs)
