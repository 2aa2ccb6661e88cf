SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE id = 's2'
