WITH r AS (SELECT DISTINCT seq, id, vc, arrival_time AS t FROM sensor_readings WHERE id IS NOT NULL AND vc IS NOT NULL),
m AS (SELECT x.seq, x.id, x.vc, count(y.seq) AS n_before, CAST(quantile_disc(y.vc, 0.5) AS INTEGER) AS usual
      FROM r x LEFT JOIN r y ON y.id = x.id AND (y.t < x.t OR y.t = x.t AND y.seq < x.seq) AND y.t >= x.t - INTERVAL 1 HOUR
      GROUP BY x.seq, x.id, x.vc)
SELECT *, coalesce(CAST(vc AS BIGINT) - usual > 10, false) AS alert FROM m
