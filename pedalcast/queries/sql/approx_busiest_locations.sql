SELECT pickup_location_id, count(*) AS estimated_rides,
       (sum(count(*)) OVER ())::BIGINT AS total_rides
FROM ${valid_trips}
GROUP BY 1
QUALIFY estimated_rides * 100 >= total_rides
