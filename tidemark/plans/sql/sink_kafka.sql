SELECT value FROM sensor_lines
