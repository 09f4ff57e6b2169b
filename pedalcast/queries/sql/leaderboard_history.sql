WITH ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY prediction_time) AS batch,
           row_number() OVER (PARTITION BY prediction_time
                              ORDER BY predicted_rides DESC, location_id) AS place
    FROM predictions
)
SELECT now.prediction_time, now.place, now.location_id, now.predicted_rides,
       earlier.place AS previous_place, earlier.predicted_rides AS previous_rides
FROM ranked AS now
LEFT JOIN ranked AS earlier
  ON earlier.location_id = now.location_id AND earlier.batch = now.batch - 1
WHERE now.place <= 3
