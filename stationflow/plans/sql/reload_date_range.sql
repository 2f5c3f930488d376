, loaded AS (
    SELECT c.*, l.station_id IS NOT NULL AS stored, l.value AS old_value
    FROM current_obs AS c
    LEFT JOIN lake_observations AS l ON l.station_id = c.station_id AND l.date = c.date AND l.datatype = c.datatype
    WHERE c.date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
),
merged AS (
    SELECT station_id, date, datatype, value FROM loaded
    UNION ALL
    SELECT station_id, date, datatype, value FROM lake_observations AS l
    WHERE NOT EXISTS (SELECT 1 FROM loaded AS c WHERE l.station_id = c.station_id AND l.date = c.date AND l.datatype = c.datatype)
)
SELECT
    c.station_id, c.added, c.revised, c.unchanged,
    count(*) FILTER (WHERE m.value > r.above OR m.value < r.below) AS extremes,
    count(m.value) AS signals
FROM (
    SELECT
        station_id,
        count(*) FILTER (WHERE NOT stored) AS added,
        count(*) FILTER (WHERE stored AND value IS DISTINCT FROM old_value) AS revised,
        count(*) FILTER (WHERE stored AND value IS NOT DISTINCT FROM old_value) AS unchanged
    FROM loaded
    GROUP BY station_id
) AS c
JOIN merged AS m ON m.station_id = c.station_id
LEFT JOIN std_rules AS r ON r.datatype = m.datatype
GROUP BY ALL
