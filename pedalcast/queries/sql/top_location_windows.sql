SELECT * FROM ${lag_windows} SEMI JOIN ${top_locations_by_rides} USING (pickup_location_id)
