SELECT station_id, datatype, date, value, is_extreme, consecutive_days FROM signals
