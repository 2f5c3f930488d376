SELECT
    requested_station, reason, CAST(date_trunc('month', arrived) AS DATE) AS fetch_month,
    count(*) AS rejects, max(arrived) AS last_reject_at
FROM (
    SELECT DISTINCT
        requested_station, record_id AS delivery, 0 AS item, fetched_at AS arrived,
        CASE WHEN date_text IS NULL THEN 'missing_date' ELSE 'invalid_date' END AS reason
    FROM parsed_records
    WHERE obs_date IS NULL
    UNION ALL
    SELECT requested_station, page_id, item, landed_at, CASE WHEN day IS NULL THEN 'missing_date' ELSE 'invalid_date' END
    FROM (
        SELECT *, json_extract_string(body, '$[' || item || '].DATE') AS day
        FROM (
            SELECT DISTINCT requested_station, page_id, landed_at, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS item
            FROM landed_pages
            WHERE json_valid(body)
        )
    )
    WHERE day IS NULL OR NOT regexp_full_match(substr(day, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        OR try_cast(substr(day, 1, 10) AS DATE) IS NULL
    UNION ALL
    SELECT DISTINCT requested_station, page_id, 0, landed_at, 'malformed_page' FROM landed_pages WHERE NOT json_valid(body)
)
GROUP BY ALL
