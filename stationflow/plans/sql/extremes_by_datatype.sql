SELECT datatype, count(*) AS extreme_events,
    CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM mart_extremes
GROUP BY datatype
