WITH to_score AS (
    SELECT pickup_location_id, pickup_hour, 'demand_full' AS model_name, 1 AS model_version,
           lags[2:] || [target, (hour_of_day + 1) % 24,
                        (day_of_week + (hour_of_day = 23)::INT) % 7, pickup_location_id] AS inputs
    FROM ${complete_features}
    QUALIFY pickup_hour = max(pickup_hour) OVER (PARTITION BY pickup_location_id)
)
SELECT pickup_location_id AS location_id, pickup_hour + INTERVAL 1 HOUR AS forecast_hour, score,
       floor(greatest(score, 0))::BIGINT AS predicted_rides
FROM to_score JOIN ${reached_leaves} USING (inputs)
