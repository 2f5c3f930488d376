SELECT
    station_id,
    CAST(date + 1 AS DATE) AS window_start,
    CAST(next_date - 1 AS DATE) AS window_end,
    CAST(next_date - date - 1 AS BIGINT) AS missing_days
FROM (
    SELECT station_id, date, lead(date) OVER (PARTITION BY station_id ORDER BY date) AS next_date
    FROM (SELECT DISTINCT station_id, date FROM current_obs)
)
WHERE next_date - date > 1
