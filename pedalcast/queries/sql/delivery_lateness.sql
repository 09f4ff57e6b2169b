SELECT strftime(start_time, '%Y%m') AS start_month, archive_month, count(*) AS rides,
       sum(rides) OVER (PARTITION BY start_month ORDER BY archive_month)
       / sum(rides) OVER (PARTITION BY start_month) AS share_known
FROM ${valid_trips}
GROUP BY 1, 2
