WITH r AS (SELECT DISTINCT * FROM sensor_readings), b AS (
  SELECT seq, id,
         max(CASE WHEN vc IS NOT NULL THEN struct_pack(v := vc, a := -epoch_us(arrival_time), q := -seq, s := seq, t := ts) END) OVER (PARTITION BY id ORDER BY arrival_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM r)
SELECT seq, id, best.s AS best_seq, best.t AS best_ts, best.v AS best_vc FROM b
