SELECT *
FROM ${written_features}
QUALIFY pickup_hour = max(pickup_hour) OVER (PARTITION BY pickup_location_id)
