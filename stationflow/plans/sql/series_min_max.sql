SELECT station_id, datatype, min(value) AS min_value, max(value) AS max_value
FROM vals
GROUP BY station_id, datatype
