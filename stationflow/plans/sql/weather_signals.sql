SELECT station_id, date, datatype, value, rolling_avg_7d, rolling_avg_30d, deviation,
    is_extreme, severity_score, consecutive_days
FROM signals
