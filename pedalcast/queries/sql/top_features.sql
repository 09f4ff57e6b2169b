WITH used AS (
    SELECT model_name, model_version, input_no,
           sum(len([n FOR n IN nodes IF n.leaf_value IS NULL AND n.input_index = input_no]))::BIGINT
               AS importance
    FROM (SELECT *, unnest(range(31)) AS input_no FROM model_trees)
    GROUP BY ALL
)
SELECT model_name, model_version,
       CASE input_no WHEN 28 THEN 'hour_of_day' WHEN 29 THEN 'day_of_week'
                     WHEN 30 THEN 'pickup_location_id' ELSE 'feature_' || (input_no + 1)
       END AS feature,
       importance,
       (11 - row_number() OVER (PARTITION BY model_name, model_version
                                ORDER BY importance DESC, input_no))::INT AS position
FROM used
QUALIFY position >= 1
