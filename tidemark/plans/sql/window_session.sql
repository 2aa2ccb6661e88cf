WITH r AS (SELECT DISTINCT * FROM sensor_readings), g AS (SELECT *, CASE WHEN epoch_us(arrival_time) - epoch_us(lag(arrival_time) OVER (PARTITION BY id ORDER BY arrival_time, seq)) <= 5000000 THEN 0 ELSE 1 END AS brk FROM r),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY arrival_time, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT id, min(arrival_time) AS session_start, max(arrival_time) + INTERVAL 5 SECOND AS session_end, count(*) AS n, CAST(sum(vc) AS BIGINT) AS vc_sum FROM s GROUP BY id, sid
