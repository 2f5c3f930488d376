SELECT station_id, datatype, date, value, is_extreme, severity_score FROM signals
