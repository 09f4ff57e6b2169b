WITH counts AS ${hourly_counts}
SELECT pickup_location_id, count(*) AS n_rows,
       count(*) FILTER (target <> coalesce(rides, 0)) AS n_different,
       sum(target)::BIGINT AS stored_rides, coalesce(sum(rides), 0)::BIGINT AS counted_rides
FROM hourly_features LEFT JOIN counts USING (pickup_location_id, pickup_hour)
WHERE target IS NOT NULL
  AND pickup_hour >= (SELECT min(pickup_hour) FROM counts)
  AND pickup_hour <= (SELECT max(pickup_hour) FROM counts)
GROUP BY 1
