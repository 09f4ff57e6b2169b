SELECT model_name, model_version,
       (row_number() OVER (PARTITION BY model_name ORDER BY model_version))::INT AS position,
       description, metrics['mae'] AS mae,
       model_version = max(model_version) OVER (PARTITION BY model_name) AS is_latest
FROM model_registry
