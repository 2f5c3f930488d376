SELECT
    row_number() OVER (ORDER BY station_id COLLATE "binary", datatype COLLATE "binary", date) AS seq,
    station_id, datatype, date, value
FROM signals
