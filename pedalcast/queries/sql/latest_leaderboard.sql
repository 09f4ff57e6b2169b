SELECT location_id, row_number() OVER (ORDER BY predicted_rides DESC, location_id) AS place,
       predicted_rides, strftime(prediction_time, '%Y-%m-%d %H:%M:%S') AS as_of
FROM predictions
WHERE prediction_time = (SELECT max(prediction_time) FROM predictions)
