SELECT vc AS value, 'readings' AS origin FROM sensor_readings WHERE vc IS NOT NULL
UNION ALL
SELECT CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END, 'thresholds' FROM threshold_lines WHERE (CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END) IS NOT NULL
