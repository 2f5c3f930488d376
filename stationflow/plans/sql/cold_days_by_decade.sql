SELECT CAST(floor(d.year / 10) * 10 AS BIGINT) AS decade, count(*) AS extreme_cold_days
FROM facts AS f
JOIN dim_date AS d ON d.date_id = f.date_id
WHERE f.datatype = 'TMIN' AND f.is_extreme
GROUP BY 1
ORDER BY 1
