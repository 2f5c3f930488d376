SELECT o.station_id, o.date, o.datatype, o.value, w.window_start, w.window_end
FROM current_obs AS o
JOIN (
    SELECT
        s.station_id,
        coalesce(c.last_run_date, DATE '1938-01-01') AS window_start,
        CAST(least(
            coalesce(c.last_run_date, DATE '1938-01-01') + INTERVAL 120 MONTH - INTERVAL 1 DAY,
            DATE '2027-01-01' - INTERVAL 1 DAY
        ) AS DATE) AS window_end
    FROM stations AS s
    LEFT JOIN station_cursors AS c ON c.station_id = s.station_id
) AS w ON w.station_id = o.station_id
WHERE o.date BETWEEN w.window_start AND w.window_end
