SELECT pickup_location_id, min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
       count(*) AS idle_hours, bool_or(is_edge) AS at_edge
FROM (
    SELECT *, sum(rides) OVER (PARTITION BY pickup_location_id ORDER BY pickup_hour) AS so_far,
           pickup_hour IN (min(pickup_hour) OVER (), max(pickup_hour) OVER ()) AS is_edge
    FROM ${hourly_grid}
)
WHERE rides = 0
GROUP BY pickup_location_id, so_far
HAVING count(*) >= 24
