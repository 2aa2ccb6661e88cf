SELECT id, ts, vc FROM sensor_readings
