SELECT location_id, predicted_rides, prediction_time
FROM (SELECT * FROM predictions UNION ALL BY NAME SELECT * FROM prediction_writes)
WHERE location_id IS NOT NULL AND prediction_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, prediction_time
                           ORDER BY write_id IS NULL, write_id DESC) = 1
