WITH counts AS (
    SELECT archive_month, pickup_location_id, pickup_hour, count(*)::INT AS rides
    FROM ${valid_trips}
    GROUP BY ALL
),
busiest AS (
    SELECT archive_month, pickup_location_id
    FROM counts
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY archive_month
                               ORDER BY sum(rides) DESC, pickup_location_id) <= 3
),
last_hours AS (
    SELECT archive_month, unnest(generate_series(max(pickup_hour) - INTERVAL 28 HOUR,
                                                 max(pickup_hour), INTERVAL 1 HOUR)) AS pickup_hour
    FROM counts
    GROUP BY 1
    HAVING max(pickup_hour) >= min(pickup_hour) + INTERVAL 28 HOUR
),
runs AS (
    SELECT archive_month, pickup_location_id, max(pickup_hour) AS target_hour,
           list(coalesce(rides, 0) ORDER BY pickup_hour) AS lags
    FROM busiest
    JOIN last_hours USING (archive_month)
    LEFT JOIN counts USING (archive_month, pickup_location_id, pickup_hour)
    GROUP BY 1, 2
)
SELECT pickup_location_id, strptime(archive_month, '%Y%m') + INTERVAL 1 MONTH AS pickup_hour,
       lags[1] AS feature_1, lags[2] AS feature_2, lags[3] AS feature_3, lags[4] AS feature_4,
       lags[5] AS feature_5, lags[6] AS feature_6, lags[7] AS feature_7, lags[8] AS feature_8,
       lags[9] AS feature_9, lags[10] AS feature_10, lags[11] AS feature_11, lags[12] AS feature_12,
       lags[13] AS feature_13, lags[14] AS feature_14, lags[15] AS feature_15,
       lags[16] AS feature_16, lags[17] AS feature_17, lags[18] AS feature_18,
       lags[19] AS feature_19, lags[20] AS feature_20, lags[21] AS feature_21,
       lags[22] AS feature_22, lags[23] AS feature_23, lags[24] AS feature_24,
       lags[25] AS feature_25, lags[26] AS feature_26, lags[27] AS feature_27,
       lags[28] AS feature_28,
       hour(target_hour)::INT AS hour_of_day, (isodow(target_hour) - 1)::INT AS day_of_week,
       lags[29] AS target
FROM runs
