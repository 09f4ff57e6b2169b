SELECT ride_id, start_time AS started_at, end_time AS ended_at, start_station_id, duration_us,
       pickup_location_id, pickup_hour
FROM ${valid_trips}
