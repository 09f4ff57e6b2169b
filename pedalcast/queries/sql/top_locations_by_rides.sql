SELECT pickup_location_id, count(*) AS rides
FROM ${valid_trips}
GROUP BY 1
ORDER BY rides DESC, pickup_location_id
LIMIT 3
