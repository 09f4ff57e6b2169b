-- Every window of 28 lags, for all locations.
SELECT pickup_location_id, pickup_hour,
       lags[1] AS feature_1, lags[2] AS feature_2, lags[3] AS feature_3, lags[4] AS feature_4,
       lags[5] AS feature_5, lags[6] AS feature_6, lags[7] AS feature_7, lags[8] AS feature_8,
       lags[9] AS feature_9, lags[10] AS feature_10, lags[11] AS feature_11, lags[12] AS feature_12,
       lags[13] AS feature_13, lags[14] AS feature_14, lags[15] AS feature_15,
       lags[16] AS feature_16, lags[17] AS feature_17, lags[18] AS feature_18,
       lags[19] AS feature_19, lags[20] AS feature_20, lags[21] AS feature_21,
       lags[22] AS feature_22, lags[23] AS feature_23, lags[24] AS feature_24,
       lags[25] AS feature_25, lags[26] AS feature_26, lags[27] AS feature_27,
       lags[28] AS feature_28,
       hour(pickup_hour)::INT AS hour_of_day, (isodow(pickup_hour) - 1)::INT AS day_of_week,
       rides::INT AS target
FROM (
    SELECT *, list(rides::INT) OVER (PARTITION BY pickup_location_id ORDER BY pickup_hour
                                     ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS lags
    FROM ${hourly_grid}
)
WHERE len(lags) = 28
