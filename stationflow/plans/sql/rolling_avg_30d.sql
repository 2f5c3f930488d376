SELECT station_id, datatype, date, value, rolling_avg_30d FROM signals
