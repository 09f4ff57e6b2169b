WITH stored AS (
    SELECT *, [*COLUMNS('^feature_')] || [target] AS counts FROM hourly_features
), reports AS (
    SELECT pickup_location_id, pickup_hour AS reporter, unnest(counts) AS rides,
           pickup_hour + to_hours(unnest(range(-28, 1))) AS reported
    FROM stored
    WHERE (hour_of_day <> hour(pickup_hour) OR day_of_week <> isodow(pickup_hour) - 1) IS NOT TRUE
), known AS (
    SELECT pickup_location_id, reported AS pickup_hour, arg_max(rides, reporter) AS rides
    FROM reports WHERE rides IS NOT NULL GROUP BY ALL
), windows AS (
    SELECT pickup_location_id, pickup_hour,
           hour(pickup_hour)::INT AS own_hour, (isodow(pickup_hour) - 1)::INT AS own_day,
           list(rides) OVER (PARTITION BY pickup_location_id ORDER BY pickup_hour
                             RANGE INTERVAL 28 HOURS PRECEDING) AS v
    FROM known
)
SELECT pickup_location_id, pickup_hour,
       v[1] AS feature_1, v[2] AS feature_2, v[3] AS feature_3, v[4] AS feature_4,
       v[5] AS feature_5, v[6] AS feature_6, v[7] AS feature_7, v[8] AS feature_8,
       v[9] AS feature_9, v[10] AS feature_10, v[11] AS feature_11, v[12] AS feature_12,
       v[13] AS feature_13, v[14] AS feature_14, v[15] AS feature_15, v[16] AS feature_16,
       v[17] AS feature_17, v[18] AS feature_18, v[19] AS feature_19, v[20] AS feature_20,
       v[21] AS feature_21, v[22] AS feature_22, v[23] AS feature_23, v[24] AS feature_24,
       v[25] AS feature_25, v[26] AS feature_26, v[27] AS feature_27, v[28] AS feature_28,
       own_hour AS hour_of_day, own_day AS day_of_week, v[29] AS target,
       CASE WHEN counts IS NULL THEN 'added'
            WHEN counts || [stored.hour_of_day, stored.day_of_week]
                 IS NOT DISTINCT FROM v || [own_hour, own_day] THEN 'kept'
            ELSE 'mended'
       END AS status
FROM windows LEFT JOIN stored USING (pickup_location_id, pickup_hour)
WHERE len(v) = 29
