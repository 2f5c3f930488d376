SELECT
    t.datatype, t.condition, t.reference_threshold, t.configured_threshold,
    count(*) FILTER (WHERE t.side * v.value > t.side * t.reference_threshold) AS reference_extremes,
    count(*) FILTER (WHERE t.side * v.value > t.side * t.configured_threshold) AS configured_extremes,
    count(*) FILTER (WHERE t.side * v.value > greatest(t.side * t.reference_threshold, t.side * t.configured_threshold)
        AND t.reference_threshold IS NOT NULL AND t.configured_threshold IS NOT NULL) AS common_extremes
FROM (
    SELECT
        coalesce(p.datatype, r.datatype) AS datatype,
        CASE WHEN coalesce(p.datatype, r.datatype) = 'TMIN' THEN 'below' ELSE 'above' END AS condition,
        CASE WHEN coalesce(p.datatype, r.datatype) = 'TMIN' THEN -1 ELSE 1 END AS side,
        round(CASE p.unit
            WHEN 'F' THEN (p.number - 32) * 5 / 9
            WHEN 'inches' THEN p.number * CAST(25.4 AS DOUBLE)
            WHEN 'mph' THEN p.number * CAST(0.44704 AS DOUBLE)
        END, 4) AS reference_threshold,
        CASE WHEN coalesce(p.datatype, r.datatype) = 'TMIN' THEN r.below ELSE r.above END AS configured_threshold
    FROM (SELECT *, try_cast(trim(threshold) AS DOUBLE) AS number FROM reference_thresholds) AS p
    FULL OUTER JOIN std_rules AS r ON r.datatype = p.datatype
) AS t
LEFT JOIN vals AS v ON v.datatype = t.datatype
GROUP BY ALL
