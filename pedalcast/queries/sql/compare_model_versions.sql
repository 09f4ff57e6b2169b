WITH to_score AS (
    SELECT inputs, target,
           unnest((SELECT list({model_name: model_name, model_version: model_version})
                   FROM model_registry), recursive := true)
    FROM ${complete_features}
),
errors AS (
    SELECT model_name, model_version, count(*) AS n_rows, avg(abs(score - target)) AS mae,
           sqrt(avg((score - target) ^ 2)) AS rmse, avg(score - target) AS bias
    FROM to_score JOIN ${reached_leaves} USING (model_name, model_version, inputs)
    GROUP BY ALL
)
SELECT errors.*, metrics['mae'] AS registered_mae,
       (row_number() OVER (PARTITION BY model_name ORDER BY mae, model_version))::INT AS place
FROM errors JOIN model_registry USING (model_name, model_version)
