WITH r AS (SELECT DISTINCT * FROM sensor_readings),
c AS (SELECT seq, arrival_time, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END AS thr FROM threshold_lines WHERE (CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END) IS NOT NULL),
m AS (SELECT r.seq, r.id, r.vc,
             (SELECT arg_max(c.thr, struct_pack(a := c.arrival_time, s := c.seq)) FROM c WHERE c.arrival_time <= r.arrival_time) AS thr
      FROM r)
SELECT seq, id, vc, coalesce(thr, 0) AS threshold, coalesce(vc > coalesce(thr, 0), false) AS alert FROM m
