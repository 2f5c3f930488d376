SELECT station_id, datatype, date, value, deviation FROM signals
