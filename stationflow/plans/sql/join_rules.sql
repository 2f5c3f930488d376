SELECT station_id, date, datatype, value, above, below FROM flagged
