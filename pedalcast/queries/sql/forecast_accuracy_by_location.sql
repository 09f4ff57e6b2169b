SELECT location_id, count(*) AS n_hours, sum(predicted_rides)::BIGINT AS predicted_total,
       sum(actual_rides)::BIGINT AS actual_total, avg(abs(error_rides)) AS mae,
       sqrt(avg(error_rides ^ 2)) AS rmse, avg(error_rides) AS bias
FROM ${hourly_errors}
GROUP BY 1
