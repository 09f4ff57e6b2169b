SELECT pickup_location_id, pickup_hour, rides, mean_4_weeks AS usual_rides
FROM ${rolling_demand_features}
WHERE rides >= 3 AND rides > 3 * mean_4_weeks
