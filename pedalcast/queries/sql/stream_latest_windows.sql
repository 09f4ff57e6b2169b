SELECT * FROM ${last_window}
