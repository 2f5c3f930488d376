SELECT 'events_by_decade' AS measure, CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) AS group_key,
    CAST(count(*) AS DOUBLE) AS value,
    CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS share
FROM mart_extremes WHERE year IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'events_by_season', season, CAST(count(*) AS DOUBLE),
    CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE)
FROM mart_extremes WHERE season IS NOT NULL GROUP BY season
UNION ALL
SELECT 'events_by_datatype', datatype, CAST(count(*) AS DOUBLE),
    CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE)
FROM mart_extremes GROUP BY datatype
UNION ALL
SELECT 'avg_tmax_by_year', CAST(year(date) AS VARCHAR),
    CAST(sum(CAST(round(value * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * CAST(10 AS DOUBLE)),
    CAST(NULL AS DOUBLE)
FROM vals WHERE datatype = 'TMAX' GROUP BY 2
UNION ALL
SELECT 'avg_tmin_by_year', CAST(year(date) AS VARCHAR),
    CAST(sum(CAST(round(value * 10) AS BIGINT)) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * CAST(10 AS DOUBLE)),
    CAST(NULL AS DOUBLE)
FROM vals WHERE datatype = 'TMIN' GROUP BY 2
