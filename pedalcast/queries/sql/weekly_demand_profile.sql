SELECT pickup_location_id, (isodow(pickup_hour) - 1)::INT AS day_of_week,
       hour(pickup_hour)::INT AS hour_of_day, count(*) AS n_hours, sum(rides)::BIGINT AS rides,
       avg(rides) AS mean_rides, max(rides) AS max_rides
FROM ${hourly_grid}
GROUP BY ALL
