WITH stored AS ${upsert_predictions}
SELECT location_id, row_number() OVER (ORDER BY predicted_rides DESC, location_id) AS place,
       predicted_rides, prediction_time
FROM stored
WHERE prediction_time = (SELECT max(prediction_time) FROM stored)
