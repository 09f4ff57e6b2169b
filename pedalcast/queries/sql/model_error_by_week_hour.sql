SELECT day_of_week, hour_of_day, count(*) AS n_rows, avg(abs(score - target)) AS mae,
       avg(score - target) AS bias, avg(abs(floor(greatest(score, 0)) - target)) AS served_mae,
       avg(floor(greatest(score, 0)) - target) AS served_bias
FROM ${serving_scores}
GROUP BY ALL
