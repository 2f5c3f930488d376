SELECT season, count(*) AS extreme_events,
    CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM mart_extremes
WHERE season IS NOT NULL
GROUP BY season
