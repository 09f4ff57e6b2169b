SELECT *,
       CASE WHEN count(*) OVER one_day = 24 THEN avg(rides) OVER one_day END AS mean_24h,
       CASE WHEN count(*) OVER one_day = 24 THEN max(rides) OVER one_day END AS max_24h,
       CASE WHEN count(*) OVER one_week = 168 THEN avg(rides) OVER one_week END AS mean_168h,
       CASE WHEN count(*) OVER one_week = 168 THEN stddev_pop(rides) OVER one_week
       END AS stddev_168h,
       lag(rides, 168) OVER series AS week_ago,
       (lag(rides, 168) OVER series + lag(rides, 336) OVER series
        + lag(rides, 504) OVER series + lag(rides, 672) OVER series) / 4 AS mean_4_weeks
FROM ${hourly_grid}
WINDOW series AS (PARTITION BY pickup_location_id ORDER BY pickup_hour),
       one_day AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
       one_week AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
