-- The feature rows without a null, with their lags and all model inputs as lists.
SELECT *, [*COLUMNS('^feature_')] AS lags,
       lags || [hour_of_day, day_of_week, pickup_location_id] AS inputs
FROM hourly_features
WHERE COLUMNS(*) IS NOT NULL
