SELECT station_id, date, datatype, value, threshold, condition FROM events
UNION ALL
SELECT station_id, date, datatype, value, threshold, condition FROM events
