SELECT 'stg_observations' AS model, 'view' AS kind, count(*) AS row_count FROM stg_observations
UNION ALL SELECT 'stg_date', 'view', count(*) FROM stg_date
UNION ALL SELECT 'stg_signals', 'view', count(*) FROM stg_signals
UNION ALL SELECT 'mart_extremes', 'table', count(*) FROM mart_extremes
UNION ALL SELECT 'mart_signals', 'table', count(*) FROM mart_signals
