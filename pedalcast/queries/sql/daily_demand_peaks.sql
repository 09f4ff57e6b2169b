SELECT *, rides / sum(rides) OVER (PARTITION BY pickup_date) AS share
FROM (
    SELECT pickup_location_id, pickup_hour::DATE AS pickup_date, sum(rides)::BIGINT AS rides,
           count(*)::INT AS active_hours,
           first(hour(pickup_hour) ORDER BY rides DESC, pickup_hour)::INT AS peak_hour,
           max(rides) AS peak_rides
    FROM ${hourly_counts}
    GROUP BY ALL
)
