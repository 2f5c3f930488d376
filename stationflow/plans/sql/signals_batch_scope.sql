-- Continues the shared WITH list: signals computed inside each fetch batch.
, batch_current AS (
    SELECT batch_id, station_id, date, datatype, value
    FROM (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY batch_id, station_id, date, datatype ORDER BY fetched_at DESC, record_id DESC
            ) AS rn
        FROM observations
    )
    WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value)
),
batch_base AS (
    SELECT
        v.batch_id, v.station_id, v.date, v.datatype, v.value, r.above, r.below,
        coalesce(v.value > r.above OR v.value < r.below, false) AS is_extreme,
        row_number() OVER w AS rn,
        sum(CAST(round(v.value * 10) AS BIGINT)) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
        count(*) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
        sum(CAST(round(v.value * 10) AS BIGINT)) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
        count(*) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
        max(v.value) OVER (PARTITION BY v.batch_id, v.station_id, v.datatype) AS series_max,
        min(v.value) OVER (PARTITION BY v.batch_id, v.station_id, v.datatype) AS series_min
    FROM batch_current AS v
    LEFT JOIN std_rules AS r ON r.datatype = v.datatype
    WINDOW w AS (PARTITION BY v.batch_id, v.station_id, v.datatype ORDER BY v.date)
),
batch_streak AS (
    SELECT
        *,
        CAST(s7 AS DOUBLE) / (CAST(n7 AS DOUBLE) * CAST(10 AS DOUBLE)) AS avg7,
        CAST(s30 AS DOUBLE) / (CAST(n30 AS DOUBLE) * CAST(10 AS DOUBLE)) AS avg30,
        max(CASE WHEN NOT is_extreme THEN rn END) OVER (
            PARTITION BY batch_id, station_id, datatype ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS last_normal
    FROM batch_base
),
batch_signals AS (
    SELECT
        batch_id, station_id, date, datatype, value,
        avg7 AS rolling_avg_7d,
        avg30 AS rolling_avg_30d,
        value - avg7 AS deviation,
        is_extreme,
        CAST(
            CASE
                WHEN NOT is_extreme THEN 0
                WHEN value > above THEN
                    CASE WHEN series_max - above <= 0 THEN 1
                        ELSE least(CAST(1 AS DOUBLE), (value - above) / (series_max - above)) END
                ELSE
                    CASE WHEN below - series_min <= 0 THEN 1
                        ELSE least(CAST(1 AS DOUBLE), (below - value) / (below - series_min)) END
            END AS DOUBLE
        ) AS severity_score,
        CAST(CASE WHEN is_extreme THEN rn - coalesce(last_normal, 0) ELSE 0 END AS INTEGER) AS consecutive_days
    FROM batch_streak
),
batch_order AS (
    SELECT batch_id, max(fetched_at) AS batch_at FROM observations GROUP BY batch_id
)
SELECT station_id, date, datatype, value, rolling_avg_7d, rolling_avg_30d, deviation, is_extreme,
    severity_score, consecutive_days, batch_id
FROM (
    SELECT
        s.*,
        row_number() OVER (
            PARTITION BY s.station_id, s.date, s.datatype ORDER BY o.batch_at DESC, s.batch_id DESC
        ) AS pick
    FROM batch_signals AS s
    JOIN batch_order AS o ON o.batch_id = s.batch_id
)
WHERE pick = 1
