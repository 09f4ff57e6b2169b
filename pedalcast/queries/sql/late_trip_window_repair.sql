SELECT windows.*, count(*) AS late_rides
FROM ${lag_windows} AS windows
JOIN ${valid_trips} AS trip
  ON trip.pickup_location_id = windows.pickup_location_id
 AND trip.pickup_hour BETWEEN windows.pickup_hour - INTERVAL 28 HOUR AND windows.pickup_hour
WHERE trip.archive_month > strftime(trip.start_time, '%Y%m')
GROUP BY ALL
