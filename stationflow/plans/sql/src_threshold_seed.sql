SELECT datatype, CAST(trim(threshold) AS DOUBLE) AS threshold, unit FROM reference_thresholds
