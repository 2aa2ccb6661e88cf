WITH r AS (SELECT DISTINCT * FROM sensor_readings), p AS (SELECT seq, id, arrival_time,
                 lag(vc) OVER (PARTITION BY id ORDER BY arrival_time, seq) AS pv,
                 lag(arrival_time) OVER (PARTITION BY id ORDER BY arrival_time, seq) AS pt FROM r)
SELECT seq, id, CASE WHEN epoch_us(arrival_time) - epoch_us(pt) < 5000000 THEN pv END AS prev_vc FROM p
