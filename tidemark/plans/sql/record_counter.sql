WITH r AS (SELECT DISTINCT * FROM sensor_readings)
SELECT seq, source_partition, row_number() OVER (PARTITION BY source_partition ORDER BY arrival_time, seq) AS n FROM r
