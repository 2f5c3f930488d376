SELECT station_id, datatype, longest_streak, streak_start, streak_end
FROM (
    SELECT
        e.station_id,
        e.datatype,
        e.consecutive_days AS longest_streak,
        (SELECT max(s.date) FROM signals AS s
            WHERE s.station_id = e.station_id AND s.datatype = e.datatype
                AND s.consecutive_days = 1 AND s.date <= e.date) AS streak_start,
        e.date AS streak_end,
        row_number() OVER (
            PARTITION BY e.station_id, e.datatype ORDER BY e.consecutive_days DESC, e.date
        ) AS pick
    FROM signals AS e
    WHERE e.consecutive_days > 0
)
WHERE pick = 1
