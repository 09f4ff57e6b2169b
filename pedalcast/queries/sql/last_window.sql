SELECT * FROM ${lag_windows} QUALIFY pickup_hour = max(pickup_hour) OVER ()
