WITH valid AS ${valid_trips},
moves AS (
    SELECT pickup_location_id AS location_id, pickup_hour AS clock_hour, -1 AS bikes FROM valid
    UNION ALL
    SELECT end_location_id, date_trunc('hour', end_time), 1
    FROM valid
    WHERE end_location_id IS NOT NULL
)
SELECT location_id, clock_hour, count(*) FILTER (bikes < 0) AS pickups,
       count(*) FILTER (bikes > 0) AS dropoffs, sum(bikes)::BIGINT AS net,
       (sum(net) OVER (PARTITION BY location_id, clock_hour::DATE
                       ORDER BY clock_hour))::BIGINT AS day_net
FROM moves
GROUP BY 1, 2
