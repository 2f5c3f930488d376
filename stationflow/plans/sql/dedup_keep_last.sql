SELECT station_id, date, datatype, value FROM current_obs
