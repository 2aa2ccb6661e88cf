SELECT DISTINCT seq, vc, CAST(((vc % 4) + 4) % 4 AS INTEGER) AS partition_id FROM sensor_readings WHERE vc IS NOT NULL
