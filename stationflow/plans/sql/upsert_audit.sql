SELECT
    'weather_data' AS table_name,
    (SELECT count(*) FROM observations) AS rows_appended,
    (SELECT count(*) FROM lake_observations) + (SELECT count(*) FROM observations) - count(*) AS duplicates_dropped,
    count(*) AS final_rows
FROM (
    SELECT station_id, date, datatype FROM lake_observations
    UNION
    SELECT station_id, date, datatype FROM observations
)
