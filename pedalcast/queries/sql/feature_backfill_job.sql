WITH fresh AS ${lag_windows}
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM hourly_features ANTI JOIN fresh USING (pickup_location_id, pickup_hour)
