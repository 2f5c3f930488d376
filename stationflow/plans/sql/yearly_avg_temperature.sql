SELECT
    CAST(year(date) AS INTEGER) AS year,
    CAST(sum(CASE WHEN datatype = 'TMAX' THEN CAST(round(value * 10) AS BIGINT) END) AS DOUBLE)
        / (CAST(count(CASE WHEN datatype = 'TMAX' THEN value END) AS DOUBLE) * CAST(10 AS DOUBLE)) AS avg_tmax,
    CAST(sum(CASE WHEN datatype = 'TMIN' THEN CAST(round(value * 10) AS BIGINT) END) AS DOUBLE)
        / (CAST(count(CASE WHEN datatype = 'TMIN' THEN value END) AS DOUBLE) * CAST(10 AS DOUBLE)) AS avg_tmin
FROM vals
WHERE datatype IN ('TMAX', 'TMIN')
GROUP BY 1
