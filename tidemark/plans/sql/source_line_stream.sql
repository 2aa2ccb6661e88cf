SELECT seq, arrival_time, value FROM sensor_lines
