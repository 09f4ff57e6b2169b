-- The feature table after its pending writes, with the write that set each row.
SELECT *
FROM (SELECT * FROM hourly_features UNION ALL BY NAME SELECT * FROM feature_writes)
WHERE pickup_location_id IS NOT NULL AND pickup_hour IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pickup_location_id, pickup_hour
                           ORDER BY write_id IS NULL, write_id DESC) = 1
