SELECT prediction_time, row_number() OVER (ORDER BY prediction_time) AS position,
       ids[1] AS location_1, max(predicted_rides) FILTER (location_id = ids[1]) AS rides_1,
       ids[2] AS location_2, max(predicted_rides) FILTER (location_id = ids[2]) AS rides_2,
       ids[3] AS location_3, max(predicted_rides) FILTER (location_id = ids[3]) AS rides_3
FROM (SELECT *, ${most_predicted} AS ids FROM predictions)
WHERE list_contains(ids, location_id)
GROUP BY prediction_time, ids
