SELECT pickup_location_id, count(*) AS n_rows, avg(abs(score - target)) AS mae,
       sqrt(avg((score - target) ^ 2)) AS rmse, avg(score - target) AS bias,
       avg(abs(feature_28 - target)) AS naive_mae, 1 - mae / nullif(naive_mae, 0) AS skill
FROM ${serving_scores}
GROUP BY 1
