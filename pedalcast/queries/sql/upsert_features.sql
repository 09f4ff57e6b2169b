SELECT * EXCLUDE (write_id) FROM ${written_features}
