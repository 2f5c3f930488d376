SELECT station_id, date, datatype, value, CAST(NULL AS BIGINT) AS record_id,
    CAST(NULL AS TIMESTAMPTZ) AS fetched_at, 'stored' AS source
FROM lake_observations
UNION ALL
SELECT station_id, date, datatype, value, record_id, fetched_at, 'new' AS source
FROM observations
