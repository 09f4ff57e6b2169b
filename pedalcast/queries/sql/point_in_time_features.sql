SELECT location_id, prediction_time, predicted_rides, pickup_hour,
       (epoch_us(prediction_time) - epoch_us(pickup_hour)) // 1000000 AS age_seconds,
       hourly_features.* EXCLUDE (pickup_location_id, pickup_hour)
FROM predictions
ASOF LEFT JOIN hourly_features
  ON location_id = pickup_location_id AND prediction_time >= pickup_hour
