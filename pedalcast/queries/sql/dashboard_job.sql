SELECT 'latest' AS panel, place AS position, location_id::VARCHAR AS item,
       (SELECT max(prediction_time) FROM predictions) AS prediction_time, predicted_rides AS amount
FROM ${latest_leaderboard}
UNION ALL
SELECT 'compare', row_number() OVER (ORDER BY prediction_time, location_id), location_id::VARCHAR,
       prediction_time, predicted_rides
FROM predictions
WHERE list_contains(${most_predicted}, location_id)
UNION ALL
SELECT 'trend', position, location_id::VARCHAR, prediction_time, predicted_rides
FROM ${prediction_trend}
WHERE location_id = (SELECT min(location_id) FROM predictions)
UNION ALL
SELECT 'versions', position, description, NULL, model_version
FROM ${model_versions}
WHERE model_name = 'demand_full'
UNION ALL
SELECT 'importance', position, feature, NULL, importance
FROM ${top_features}
WHERE model_name = 'demand_full' AND model_version = (
    SELECT min(model_version) FROM model_registry WHERE model_name = 'demand_full'
)
