SELECT
    record_id,
    requested_station,
    fetched_at,
    CASE WHEN date_text IS NULL THEN 'missing_date' ELSE 'invalid_date' END AS reason,
    date_text AS raw_date
FROM parsed_records
WHERE obs_date IS NULL
