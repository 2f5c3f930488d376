SELECT
    year,
    datatype,
    round(avg(anomaly), 4) AS mean_anomaly,
    count(*) AS stations
FROM (
    SELECT station_id, datatype, year, sum(tenths - days * normal) / CAST(sum(days) AS DOUBLE) / 10 AS anomaly
    FROM (
        SELECT *, CAST(sum(tenths) OVER w AS DOUBLE) / CAST(sum(days) OVER w AS DOUBLE) AS normal
        FROM (
            SELECT
                station_id, datatype, CAST(year(date) AS INTEGER) AS year, month(date) AS month,
                sum(CAST(round(value * 10) AS BIGINT)) AS tenths, count(*) AS days
            FROM vals
            WHERE datatype IN ('TMAX', 'TMIN') AND abs(value) <> CAST(999.9 AS DOUBLE)
            GROUP BY ALL
        )
        WINDOW w AS (PARTITION BY station_id, datatype, month)
    )
    GROUP BY station_id, datatype, year
)
GROUP BY year, datatype
