SELECT
    d.station_id, d.date, d.datatype, d.record_id, d.fetched_at AS revised_at, d.old_value, d.value AS new_value,
    coalesce(d.old_value > r.above OR d.old_value < r.below, false) AS was_extreme,
    coalesce(d.value > r.above OR d.value < r.below, false) AS is_extreme
FROM (
    SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS delivery
    FROM (SELECT DISTINCT record_id, fetched_at, station_id, date, datatype, value FROM observations)
    WINDOW w AS (PARTITION BY station_id, date, datatype ORDER BY fetched_at, record_id)
) AS d
LEFT JOIN std_rules AS r ON r.datatype = d.datatype
WHERE d.delivery > 1 AND d.value IS DISTINCT FROM d.old_value
