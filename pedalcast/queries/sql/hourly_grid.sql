WITH counts AS ${hourly_counts},
cells AS (
    SELECT pickup_location_id,
           unnest((SELECT generate_series(min(pickup_hour), max(pickup_hour), INTERVAL 1 HOUR)
                   FROM counts)) AS pickup_hour
    FROM (SELECT DISTINCT pickup_location_id FROM counts)
)
SELECT pickup_location_id, pickup_hour, coalesce(rides, 0) AS rides
FROM cells LEFT JOIN counts USING (pickup_location_id, pickup_hour)
