SELECT archive_month, ride_id, started_at, ended_at, start_station_id, outcome AS reason
FROM ${judged_trips}
WHERE outcome <> 'valid'
