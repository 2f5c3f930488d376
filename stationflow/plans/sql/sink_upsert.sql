SELECT station_id, date, datatype, value FROM current_obs
UNION ALL
SELECT l.station_id, l.date, l.datatype, l.value
FROM lake_observations AS l
WHERE NOT EXISTS (
    SELECT 1 FROM current_obs AS c
    WHERE c.station_id = l.station_id AND c.date = l.date AND c.datatype = l.datatype
)
