WITH ranked AS (
    SELECT date_trunc('month', start_time) AS first_day, pickup_location_id, count(*) AS rides,
           row_number() OVER (PARTITION BY first_day
                              ORDER BY rides DESC, pickup_location_id) AS place,
           rides / sum(rides) OVER (PARTITION BY first_day) AS share
    FROM ${valid_trips}
    GROUP BY 1, 2
)
SELECT strftime(now.first_day, '%Y%m') AS start_month, now.place, now.pickup_location_id, now.rides,
       now.share, earlier.place AS previous_place
FROM ranked AS now
LEFT JOIN ranked AS earlier
  ON earlier.pickup_location_id = now.pickup_location_id
 AND earlier.first_day = now.first_day - INTERVAL 1 MONTH
WHERE now.place <= 3
