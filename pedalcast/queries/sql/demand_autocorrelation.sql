WITH series AS (
    SELECT pickup_location_id, list(deviation ORDER BY pickup_hour) AS deviations
    FROM (SELECT *, rides - avg(rides) OVER (PARTITION BY pickup_location_id) AS deviation
          FROM ${hourly_grid})
    GROUP BY 1
)
SELECT pickup_location_id, lag_hours::INT AS lag_hours,
       list_dot_product(deviations[1:len(deviations) - lag_hours], deviations[lag_hours + 1:])
       / nullif(list_dot_product(deviations, deviations), 0) AS autocorrelation
FROM (SELECT *, unnest(range(1, least(169, len(deviations)))) AS lag_hours FROM series)
