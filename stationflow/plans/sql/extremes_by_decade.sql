SELECT CAST(floor(year / 10) * 10 AS BIGINT) AS decade, count(*) AS extreme_events
FROM mart_extremes
WHERE year IS NOT NULL
GROUP BY 1
