-- Every raw trip with its parsed values and the first rule it breaks, or 'valid'.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(COLUMNS('^(start|end)ed_at$'), ' '),
                   '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN try_cast(trim(COLUMNS('^(start|end)ed_at$'), ' ') AS TIMESTAMP)
           END AS "\1_time",
           CASE WHEN regexp_full_match(trim(COLUMNS('^(start|end)_station_id$'), ' '),
                   '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(COLUMNS('^(start|end)_station_id$') AS DOUBLE)
           END AS "\1_station"
    FROM trips
)
SELECT *,
       epoch_us(end_time) - epoch_us(start_time) AS duration_us,
       try_cast(round_even(start_station, 0) AS BIGINT) AS pickup_location_id,
       try_cast(round_even(end_station, 0) AS BIGINT) AS end_location_id,
       date_trunc('hour', start_time) AS pickup_hour,
       CASE WHEN started_at IS NULL OR ended_at IS NULL THEN 'missing_time'
            WHEN duration_us IS NULL THEN 'bad_time'
            WHEN duration_us <= 0 THEN 'not_positive'
            WHEN duration_us > 18000000000 THEN 'too_long'
            WHEN start_station_id IS NULL THEN 'missing_station'
            WHEN pickup_location_id IS NULL THEN 'bad_station'
            ELSE 'valid'
       END AS outcome
FROM parsed
