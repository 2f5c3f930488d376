SELECT
    CAST(row_number() OVER (ORDER BY value DESC, date, station_id COLLATE "binary") AS INTEGER) AS rank,
    station_id, date, value AS tmax_celsius
FROM facts
WHERE datatype = 'TMAX' AND is_extreme
ORDER BY value DESC, date, station_id COLLATE "binary"
LIMIT 20
