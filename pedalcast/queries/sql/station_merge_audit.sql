SELECT pickup_location_id, sum(n)::BIGINT AS rides, count(*) AS n_stations,
       first(start_station ORDER BY n DESC, start_station) AS main_station, max(n) AS main_rides,
       max(n) / sum(n) AS main_share
FROM (SELECT pickup_location_id, start_station, count(*) AS n FROM ${valid_trips} GROUP BY ALL)
GROUP BY 1
