SELECT location_id, count(*) AS n_predictions, min(prediction_time) AS first_time,
       max(prediction_time) AS last_time,
       count(*) / (SELECT count(DISTINCT prediction_time) FROM predictions) AS coverage,
       last_time = (SELECT max(prediction_time) FROM predictions) AS in_latest_batch
FROM predictions
GROUP BY 1
