SELECT
    s.station_id,
    coalesce(c.last_run_date, DATE '1938-01-01') AS last_run_date,
    c.station_id IS NOT NULL AS has_cursor
FROM stations AS s
LEFT JOIN station_cursors AS c ON c.station_id = s.station_id
