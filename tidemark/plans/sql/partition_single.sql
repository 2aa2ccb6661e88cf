SELECT DISTINCT seq, 0 AS partition_id FROM sensor_readings
