SELECT
    r.rule_set,
    r.datatype,
    count(v.value) AS observations,
    count(v.value) FILTER (WHERE v.value > r.above OR v.value < r.below) AS extremes,
    CASE
        WHEN count(v.value) > 0
            THEN CAST(count(v.value) FILTER (WHERE v.value > r.above OR v.value < r.below) AS DOUBLE)
                / CAST(count(v.value) AS DOUBLE)
    END AS extreme_share
FROM threshold_rules AS r
LEFT JOIN vals AS v ON v.datatype = r.datatype
GROUP BY r.rule_set, r.datatype
