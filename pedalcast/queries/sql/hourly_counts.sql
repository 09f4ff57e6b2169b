SELECT pickup_location_id, pickup_hour, count(*) AS rides FROM ${valid_trips} GROUP BY ALL
