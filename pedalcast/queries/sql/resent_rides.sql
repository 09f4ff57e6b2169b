SELECT ride_id, count(*) AS copies,
       count(DISTINCT (pickup_location_id, start_time, end_time)) AS versions,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM ${valid_trips}
WHERE ride_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
