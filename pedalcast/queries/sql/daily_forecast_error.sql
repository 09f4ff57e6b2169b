SELECT prediction_date, n AS n_predictions, total / n AS mae, bias,
       sum(total) OVER week_before / sum(n) OVER week_before AS trailing_mae,
       coalesce(4 * total * sum(n) OVER week_before > 5 * n * sum(total) OVER week_before,
                false) AS alert
FROM (
    SELECT prediction_time::DATE AS prediction_date, count(*) AS n, sum(abs(error_rides)) AS total,
           avg(error_rides) AS bias
    FROM ${hourly_errors}
    GROUP BY 1
)
WINDOW week_before AS (
    ORDER BY prediction_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
