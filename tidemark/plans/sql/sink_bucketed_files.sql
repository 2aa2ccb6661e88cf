SELECT seq, strftime(arrival_time, '%Y-%m-%d--%H') AS bucket, value FROM sensor_lines
