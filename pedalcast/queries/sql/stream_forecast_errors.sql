SELECT location_id, prediction_time, predicted_rides, coalesce(rides, 0) AS actual_rides,
       predicted_rides - actual_rides AS error_rides
FROM predictions
LEFT JOIN ${hourly_counts}
  ON location_id = pickup_location_id AND date_trunc('hour', prediction_time) = pickup_hour
