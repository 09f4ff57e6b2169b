SELECT pickup_hour, COLUMNS('^feature_'), hour_of_day, day_of_week,
       pickup_location_id AS location_id
FROM hourly_features
QUALIFY pickup_hour = max(pickup_hour) OVER (PARTITION BY pickup_location_id)
