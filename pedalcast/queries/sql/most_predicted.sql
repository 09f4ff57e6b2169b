-- The ids of the three most often predicted locations, as one list.
SELECT list(location_id ORDER BY n DESC, location_id)[1:3]
FROM (SELECT location_id, count(*) AS n FROM predictions GROUP BY 1)
