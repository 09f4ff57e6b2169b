WITH windows AS (SELECT *, [*COLUMNS('^feature_')] || [target] AS counts FROM hourly_features)
SELECT now.pickup_location_id, count(*) AS n_rows,
       date_diff('hour', min(now.pickup_hour), max(now.pickup_hour)) + 1 - n_rows AS missing_hours,
       count(earlier.pickup_hour) AS n_pairs,
       count(*) FILTER (
           list_bool_or([now.counts[i] <> earlier.counts[i + 1] FOR i IN range(1, 29)])
       ) AS n_broken,
       count(*) FILTER (now.hour_of_day <> hour(now.pickup_hour)
                        OR now.day_of_week <> isodow(now.pickup_hour) - 1) AS n_wrong_calendar
FROM windows AS now
LEFT JOIN windows AS earlier
  ON earlier.pickup_location_id = now.pickup_location_id
 AND earlier.pickup_hour = now.pickup_hour - INTERVAL 1 HOUR
GROUP BY 1
