SELECT column_name, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM ${complete_features}) AS n_incomplete,
       count(*) FILTER (cell IS NULL) AS n_null, count(*) FILTER (cell = 0) AS n_zero,
       min(cell) AS min_value, max(cell) AS max_value, avg(cell) AS mean_value,
       stddev_pop(cell) AS stddev_value
FROM hourly_features
UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (COLUMNS(* EXCLUDE (pickup_location_id, pickup_hour)))
)
GROUP BY 1
