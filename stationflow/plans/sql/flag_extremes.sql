SELECT station_id, date, datatype, value, is_extreme FROM flagged
