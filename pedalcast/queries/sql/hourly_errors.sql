-- The error of each location's latest prediction per clock hour, within the span of the trips.
WITH counts AS ${hourly_counts}
SELECT *, date_trunc('hour', prediction_time) AS clock_hour
FROM ${stream_forecast_errors}
WHERE clock_hour >= (SELECT min(pickup_hour) FROM counts)
  AND clock_hour <= (SELECT max(pickup_hour) FROM counts)
QUALIFY prediction_time = max(prediction_time) OVER (PARTITION BY location_id, clock_hour)
