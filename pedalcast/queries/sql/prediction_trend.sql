SELECT location_id, prediction_time,
       (row_number() OVER (PARTITION BY location_id ORDER BY prediction_time))::INT AS position,
       predicted_rides
FROM (
    SELECT * FROM predictions
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY prediction_time DESC) <= 24
)
