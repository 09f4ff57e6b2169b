SELECT pickup_location_id, pickup_hour, count(*) AS rides,
       count(DISTINCT ride_id) + count(*) - count(ride_id) AS unique_rides
FROM ${valid_trips}
GROUP BY ALL
