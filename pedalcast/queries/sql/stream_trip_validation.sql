SELECT archive_month, outcome, count(*) AS n_rows FROM ${judged_trips} GROUP BY ALL
