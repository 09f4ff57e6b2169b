SELECT * FROM ${hourly_counts}
