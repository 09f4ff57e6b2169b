SELECT pickup_location_id, min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
       count(*) AS copies, hour_of_day, day_of_week, target
FROM ${complete_features}
GROUP BY pickup_location_id, lags, hour_of_day, day_of_week, target
HAVING count(*) > 1
