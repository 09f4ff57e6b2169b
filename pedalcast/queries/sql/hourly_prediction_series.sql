WITH hours AS (
    SELECT location_id,
           unnest(generate_series(date_trunc('hour', min(prediction_time)),
                                  (SELECT max(prediction_time) FROM predictions),
                                  INTERVAL 1 HOUR)) AS clock_hour
    FROM predictions
    GROUP BY 1
)
SELECT hours.*, prediction_time, predicted_rides,
       date_diff('hour', date_trunc('hour', prediction_time), clock_hour) AS age_hours
FROM hours
ASOF JOIN predictions
  ON hours.location_id = predictions.location_id AND clock_hour + INTERVAL 1 HOUR > prediction_time
