-- Shared common table expressions: parsed records, observations, current
-- observations, rules, signals and the star schema, over the input tables.
WITH
parsed_records AS (
    SELECT
        record_id,
        batch_id,
        fetched_at,
        requested_station,
        record,
        record['DATE'] AS date_text,
        CASE
            WHEN regexp_full_match(substr(record['DATE'], 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(substr(record['DATE'], 1, 10) AS DATE)
        END AS obs_date,
        coalesce(
            CASE
                WHEN strpos(record['STATION'], ':') > 0 THEN split_part(record['STATION'], ':', 2)
                ELSE record['STATION']
            END,
            requested_station
        ) AS station
    FROM station_days
),
observations AS (
    SELECT
        p.record_id,
        p.batch_id,
        p.fetched_at,
        p.station AS station_id,
        p.obs_date AS date,
        e.key AS datatype,
        CASE
            WHEN regexp_full_match(trim(e.value), '[+-]?[0-9]+')
                THEN CAST(try_cast(trim(e.value) AS BIGINT) AS DOUBLE) / CAST(10 AS DOUBLE)
        END AS value
    FROM parsed_records AS p, unnest(map_entries(p.record)) AS t(e)
    WHERE p.obs_date IS NOT NULL AND e.key NOT IN ('DATE', 'STATION')
),
current_obs AS (
    SELECT station_id, date, datatype, value
    FROM (
        SELECT
            *,
            row_number() OVER (
                PARTITION BY station_id, date, datatype ORDER BY fetched_at DESC, record_id DESC
            ) AS rn
        FROM observations
    )
    WHERE rn = 1
),
vals AS (
    SELECT * FROM current_obs WHERE value IS NOT NULL AND NOT isnan(value)
),
std_rules AS (
    SELECT datatype, above, below FROM threshold_rules WHERE rule_set = 'standard'
),
flagged AS (
    SELECT
        c.station_id,
        c.date,
        c.datatype,
        c.value,
        r.above,
        r.below,
        coalesce(
            c.value IS NOT NULL AND NOT isnan(c.value) AND (c.value > r.above OR c.value < r.below),
            false
        ) AS is_extreme
    FROM current_obs AS c
    LEFT JOIN std_rules AS r ON r.datatype = c.datatype
),
events AS (
    SELECT
        station_id,
        date,
        datatype,
        value,
        CASE WHEN value > above THEN above ELSE below END AS threshold,
        CASE WHEN value > above THEN 'above' ELSE 'below' END AS condition
    FROM flagged
    WHERE is_extreme
),
sig_base AS (
    SELECT
        v.station_id,
        v.date,
        v.datatype,
        v.value,
        r.above,
        r.below,
        coalesce(v.value > r.above OR v.value < r.below, false) AS is_extreme,
        row_number() OVER w AS rn,
        sum(CAST(round(v.value * 10) AS BIGINT)) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
        count(*) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
        sum(CAST(round(v.value * 10) AS BIGINT)) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
        count(*) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
        max(v.value) OVER (PARTITION BY v.station_id, v.datatype) AS series_max,
        min(v.value) OVER (PARTITION BY v.station_id, v.datatype) AS series_min
    FROM vals AS v
    LEFT JOIN std_rules AS r ON r.datatype = v.datatype
    WINDOW w AS (PARTITION BY v.station_id, v.datatype ORDER BY v.date)
),
sig_streak AS (
    SELECT
        *,
        CAST(s7 AS DOUBLE) / (CAST(n7 AS DOUBLE) * CAST(10 AS DOUBLE)) AS avg7,
        CAST(s30 AS DOUBLE) / (CAST(n30 AS DOUBLE) * CAST(10 AS DOUBLE)) AS avg30,
        max(CASE WHEN NOT is_extreme THEN rn END) OVER (
            PARTITION BY station_id, datatype ORDER BY date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS last_normal
    FROM sig_base
),
signals AS (
    SELECT
        station_id,
        date,
        datatype,
        value,
        avg7 AS rolling_avg_7d,
        avg30 AS rolling_avg_30d,
        value - avg7 AS deviation,
        is_extreme,
        CAST(
            CASE
                WHEN NOT is_extreme THEN 0
                WHEN value > above THEN
                    CASE
                        WHEN series_max - above <= 0 THEN 1
                        ELSE least(CAST(1 AS DOUBLE), (value - above) / (series_max - above))
                    END
                ELSE
                    CASE
                        WHEN below - series_min <= 0 THEN 1
                        ELSE least(CAST(1 AS DOUBLE), (below - value) / (below - series_min))
                    END
            END AS DOUBLE
        ) AS severity_score,
        CAST(CASE WHEN is_extreme THEN rn - coalesce(last_normal, 0) ELSE 0 END AS INTEGER)
            AS consecutive_days
    FROM sig_streak
),
dim_date AS (
    SELECT
        CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_id,
        date,
        CAST(year(date) AS INTEGER) AS year,
        CAST(month(date) AS INTEGER) AS month,
        CAST(day(date) AS INTEGER) AS day,
        CASE
            WHEN month(date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date) IN (6, 7, 8) THEN 'Summer'
            ELSE 'Fall'
        END AS season,
        isodow(date) >= 6 AS is_weekend
    FROM (SELECT DISTINCT date FROM current_obs WHERE date IS NOT NULL)
),
dim_location AS (
    SELECT
        f.location_id,
        f.fips_code,
        coalesce(l.state_name, 'Unknown') AS state_name,
        coalesce(l.state_abbr, '??') AS state_abbr,
        coalesce(l.region, 'Unknown') AS region
    FROM (
        SELECT
            location_id,
            CASE WHEN strpos(location, ':') > 0 THEN split_part(location, ':', 2) ELSE location END
                AS fips_code
        FROM stations
    ) AS f
    LEFT JOIN location_lookup AS l ON l.fips_code = f.fips_code
),
facts AS (
    SELECT
        f.station_id,
        strftime(f.date, '%Y-%m-%d') || '_' || f.datatype AS observation_id,
        d.date_id,
        f.date,
        s.location_id,
        f.datatype,
        f.value,
        f.is_extreme
    FROM flagged AS f
    LEFT JOIN dim_date AS d ON d.date = f.date
    LEFT JOIN stations AS s ON s.station_id = f.station_id
),
stg_observations AS (
    SELECT station_id, observation_id, date_id, location_id, datatype, value, is_extreme FROM facts
),
stg_date AS (
    SELECT date_id, date, year, month, day, season, is_weekend FROM dim_date WHERE date IS NOT NULL
),
stg_signals AS (
    SELECT
        station_id, date, datatype, value, rolling_avg_7d, rolling_avg_30d, deviation, is_extreme,
        severity_score, consecutive_days
    FROM signals
),
mart_extremes AS (
    SELECT
        o.station_id, o.observation_id, o.datatype, o.value,
        d.date, d.year, d.month, d.day, d.season, d.is_weekend
    FROM stg_observations AS o
    LEFT JOIN stg_date AS d ON d.date_id = o.date_id
    WHERE o.is_extreme
),
mart_signals AS (
    SELECT
        s.station_id, s.rolling_avg_7d, s.rolling_avg_30d, s.is_extreme, s.severity_score,
        s.consecutive_days, s.deviation, s.datatype, s.value,
        d.date, d.year, d.month, d.day, d.season, d.is_weekend
    FROM stg_signals AS s
    LEFT JOIN stg_date AS d ON d.date = s.date
),
check_not_null AS (
    SELECT 'stg_observations' AS table_name, 'not_null' AS check_name, 'observation_id' AS columns, count(*) FILTER (WHERE observation_id IS NULL) AS failures FROM stg_observations
    UNION ALL SELECT 'stg_observations', 'not_null', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM stg_observations
    UNION ALL SELECT 'stg_observations', 'not_null', 'datatype', count(*) FILTER (WHERE datatype IS NULL) FROM stg_observations
    UNION ALL SELECT 'stg_observations', 'not_null', 'value', count(*) FILTER (WHERE value IS NULL) FROM stg_observations
    UNION ALL SELECT 'stg_date', 'not_null', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM stg_date
    UNION ALL SELECT 'stg_date', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM stg_date
    UNION ALL SELECT 'stg_date', 'not_null', 'year', count(*) FILTER (WHERE year IS NULL) FROM stg_date
    UNION ALL SELECT 'stg_date', 'not_null', 'month', count(*) FILTER (WHERE month IS NULL) FROM stg_date
    UNION ALL SELECT 'stg_date', 'not_null', 'day', count(*) FILTER (WHERE day IS NULL) FROM stg_date
    UNION ALL SELECT 'stg_date', 'not_null', 'season', count(*) FILTER (WHERE season IS NULL) FROM stg_date
    UNION ALL SELECT 'stg_date', 'not_null', 'is_weekend', count(*) FILTER (WHERE is_weekend IS NULL) FROM stg_date
    UNION ALL SELECT 'stg_signals', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM stg_signals
    UNION ALL SELECT 'stg_signals', 'not_null', 'datatype', count(*) FILTER (WHERE datatype IS NULL) FROM stg_signals
    UNION ALL SELECT 'stg_signals', 'not_null', 'value', count(*) FILTER (WHERE value IS NULL) FROM stg_signals
    UNION ALL SELECT 'stg_signals', 'not_null', 'deviation', count(*) FILTER (WHERE deviation IS NULL) FROM stg_signals
    UNION ALL SELECT 'stg_signals', 'not_null', 'is_extreme', count(*) FILTER (WHERE is_extreme IS NULL) FROM stg_signals
    UNION ALL SELECT 'stg_signals', 'not_null', 'severity_score', count(*) FILTER (WHERE severity_score IS NULL) FROM stg_signals
    UNION ALL SELECT 'stg_signals', 'not_null', 'consecutive_days', count(*) FILTER (WHERE consecutive_days IS NULL) FROM stg_signals
),
check_unique AS (
    SELECT 'stg_observations' AS table_name, 'unique' AS check_name, 'station_id,observation_id' AS columns, 'warn' AS severity,
        (SELECT count(*) FROM (
            SELECT station_id, observation_id FROM stg_observations
            WHERE station_id IS NOT NULL AND observation_id IS NOT NULL
            GROUP BY station_id, observation_id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'stg_date', 'unique', 'date_id', 'error',
        (SELECT count(*) FROM (
            SELECT date_id FROM stg_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1))
),
check_foreign_keys AS (
    SELECT 'fact_weather_observations' AS table_name, 'foreign_key' AS check_name, 'date_id' AS columns, 'error' AS severity,
        (SELECT count(*) FROM facts AS f WHERE f.date_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_id = f.date_id)) AS failures
    UNION ALL
    SELECT 'fact_weather_observations', 'foreign_key', 'location_id', 'error',
        (SELECT count(*) FROM facts AS f WHERE f.location_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM dim_location AS l WHERE l.location_id = f.location_id))
),
check_extremes_subset AS (
    SELECT 'extreme_weather' AS table_name, 'subset_of_raw' AS check_name, 'station_id,date,datatype,value' AS columns, 'error' AS severity,
        (SELECT count(*) FROM events AS e WHERE NOT EXISTS (
            SELECT 1 FROM current_obs AS c
            WHERE c.station_id = e.station_id AND c.date = e.date AND c.datatype = e.datatype AND c.value = e.value
        )) AS failures
),
station_counts AS (
    SELECT
        coalesce(a.station_id, b.station_id, c.station_id, d.station_id, e.station_id) AS station_id,
        coalesce(a.n, 0) AS n_events,
        coalesce(b.n, 0) AS n_extreme_facts,
        coalesce(c.n, 0) AS n_extreme_signals,
        coalesce(d.n, 0) AS n_facts,
        coalesce(e.n, 0) AS n_current
    FROM (SELECT station_id, count(*) AS n FROM events GROUP BY station_id) AS a
    FULL OUTER JOIN (SELECT station_id, count(*) AS n FROM facts WHERE is_extreme GROUP BY station_id) AS b
        ON b.station_id = a.station_id
    FULL OUTER JOIN (SELECT station_id, count(*) AS n FROM signals WHERE is_extreme GROUP BY station_id) AS c
        ON c.station_id = coalesce(a.station_id, b.station_id)
    FULL OUTER JOIN (SELECT station_id, count(*) AS n FROM facts GROUP BY station_id) AS d
        ON d.station_id = coalesce(a.station_id, b.station_id, c.station_id)
    FULL OUTER JOIN (SELECT station_id, count(*) AS n FROM current_obs GROUP BY station_id) AS e
        ON e.station_id = coalesce(a.station_id, b.station_id, c.station_id, d.station_id)
),
check_reconcile AS (
    SELECT 'extreme_weather' AS table_name, 'reconcile' AS check_name, 'station_id' AS columns, 'error' AS severity,
        count(*) FILTER (WHERE n_events <> n_extreme_facts) AS failures FROM station_counts
    UNION ALL
    SELECT 'weather_signals', 'reconcile', 'station_id', 'error',
        count(*) FILTER (WHERE n_extreme_facts <> n_extreme_signals) FROM station_counts
    UNION ALL
    SELECT 'fact_weather_observations', 'reconcile', 'station_id', 'error',
        count(*) FILTER (WHERE n_facts <> n_current) FROM station_counts
),
check_ranges AS (
    SELECT 'weather_signals' AS table_name, 'range' AS check_name, 'severity_score' AS columns, 'error' AS severity,
        count(*) FILTER (WHERE severity_score IS NULL OR severity_score < 0 OR severity_score > 1) AS failures
    FROM signals
    UNION ALL
    SELECT 'weather_signals', 'range', 'consecutive_days', 'error',
        count(*) FILTER (WHERE consecutive_days IS NULL OR consecutive_days < 0)
    FROM signals
),
check_results AS (
    SELECT table_name, check_name, columns, 'error' AS severity, failures FROM check_not_null
    UNION ALL SELECT table_name, check_name, columns, severity, failures FROM check_unique
    UNION ALL SELECT table_name, check_name, columns, severity, failures FROM check_foreign_keys
    UNION ALL SELECT table_name, check_name, columns, severity, failures FROM check_extremes_subset
    UNION ALL SELECT table_name, check_name, columns, severity, failures FROM check_reconcile
    UNION ALL SELECT table_name, check_name, columns, severity, failures FROM check_ranges
),
checked AS (
    SELECT
        table_name, check_name, columns, severity, CAST(failures AS BIGINT) AS failures,
        CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
    FROM check_results
)
