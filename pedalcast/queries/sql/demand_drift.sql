WITH binned AS (
    SELECT pickup_location_id, target,
           len([edge FOR edge IN [0, 2, 5, 10, 20] IF target > edge]) AS own_bin,
           pickup_hour >= date_trunc('month', max(pickup_hour) OVER ()) AS is_recent
    FROM hourly_features
    WHERE target IS NOT NULL
),
shares AS (
    SELECT pickup_location_id, count(*) FILTER (NOT is_recent) AS n_before,
           count(*) FILTER (is_recent) AS n_recent,
           avg(target) FILTER (NOT is_recent) AS mean_before,
           avg(target) FILTER (is_recent) AS mean_recent,
           (count(*) FILTER (NOT is_recent AND own_bin = bin) + 1) / (n_before + 6) AS old_share,
           (count(*) FILTER (is_recent AND own_bin = bin) + 1) / (n_recent + 6) AS new_share
    FROM (SELECT *, unnest(range(6)) AS bin FROM binned)
    GROUP BY pickup_location_id, bin
)
SELECT pickup_location_id, n_before, n_recent, mean_before, mean_recent,
       sum((new_share - old_share) * ln(new_share / old_share)) AS psi
FROM shares
WHERE n_before > 0 AND n_recent > 0
GROUP BY ALL
