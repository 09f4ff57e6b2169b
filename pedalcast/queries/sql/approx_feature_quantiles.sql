SELECT strftime(pickup_hour, '%Y%m') AS pickup_month, column_name, count(*) AS n_values,
       quantile_disc(cell, 0.25) AS p25, quantile_disc(cell, 0.5) AS p50,
       quantile_disc(cell, 0.75) AS p75, quantile_disc(cell, 0.9) AS p90,
       quantile_disc(cell, 0.99) AS p99
FROM hourly_features
UNPIVOT (cell FOR column_name IN (COLUMNS('^(feature_|target)')))
GROUP BY ALL
