WITH to_score AS (
    SELECT pickup_location_id, pickup_hour, write_id,
           'demand_full' AS model_name, 1 AS model_version,
           [*COLUMNS('^feature_')] || [hour_of_day, day_of_week, pickup_location_id] AS inputs
    FROM feature_writes
    WHERE pickup_location_id IS NOT NULL AND pickup_hour IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pickup_location_id, pickup_hour
                               ORDER BY write_id DESC) = 1
)
SELECT pickup_location_id AS location_id, pickup_hour, write_id, score,
       CASE WHEN score < 0 THEN 0 ELSE floor(score)::BIGINT END AS predicted_rides
FROM to_score
LEFT JOIN (SELECT * FROM ${reached_leaves} WHERE list_count(inputs) = 31) USING (inputs)
