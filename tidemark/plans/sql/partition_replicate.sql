SELECT seq, CAST(p AS INTEGER) AS partition_id FROM (SELECT DISTINCT seq FROM sensor_readings), range(4) t(p)
