SELECT pickup_location_id, n_rows, last_hour / n_rows AS mae_last_hour,
       yesterday / n_rows AS mae_yesterday, mean_in_28ths / n_rows / 28 AS mae_window_mean,
       CASE WHEN mean_in_28ths < 28 * least(last_hour, yesterday) THEN 'window_mean'
            WHEN yesterday < last_hour THEN 'yesterday'
            ELSE 'last_hour'
       END AS best
FROM (
    SELECT pickup_location_id, count(*) AS n_rows, sum(abs(feature_28 - target)) AS last_hour,
           sum(abs(feature_5 - target)) AS yesterday,
           sum(abs(list_sum(lags) - 28 * target::BIGINT)) AS mean_in_28ths
    FROM ${complete_features}
    GROUP BY 1
)
