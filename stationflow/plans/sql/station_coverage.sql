SELECT
    station_id,
    datatype,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) AS observed_days,
    CAST(date_diff('day', min(date), max(date)) + 1 AS BIGINT) AS calendar_days,
    CAST(count(*) AS DOUBLE) / CAST(date_diff('day', min(date), max(date)) + 1 AS DOUBLE) AS coverage
FROM vals
GROUP BY station_id, datatype
