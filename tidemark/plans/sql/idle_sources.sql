WITH r AS (SELECT DISTINCT * FROM sensor_readings), p AS (SELECT source_partition, arrival_time,
                 lag(arrival_time) OVER (PARTITION BY source_partition ORDER BY arrival_time, seq) AS pt FROM r)
SELECT source_partition, pt + INTERVAL 5 SECOND AS idle_from, arrival_time AS idle_until
FROM p WHERE pt IS NOT NULL AND epoch_us(arrival_time) - epoch_us(pt) >= 5000000
