SELECT station_id, datatype, date, value, rolling_avg_7d FROM signals
