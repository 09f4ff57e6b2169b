WITH missed AS (
    SELECT *, unnest(range(date_trunc('hour', last_time) + INTERVAL 1 HOUR,
                           date_trunc('hour', next_time), INTERVAL 1 HOUR)) AS clock_hour
    FROM (
        SELECT location_id, prediction_time AS last_time,
               lead(prediction_time) OVER (PARTITION BY location_id
                                           ORDER BY prediction_time) AS next_time
        FROM predictions
    )
)
SELECT location_id, last_time, next_time, count(*) AS missed_hours,
       count(*) FILTER (
           clock_hour NOT IN (SELECT date_trunc('hour', prediction_time) FROM predictions)
       ) AS hours_without_run
FROM missed
GROUP BY 1, 2, 3
