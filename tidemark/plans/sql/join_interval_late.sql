WITH m AS (SELECT seq, key, ts, arrival_time, 0 AS side FROM left_marks WHERE ts IS NOT NULL
           UNION ALL SELECT seq, key, ts, arrival_time, 1 FROM right_marks WHERE ts IS NOT NULL),
w AS (SELECT *, max(CASE WHEN side = 0 THEN ts END) OVER o AS ml, max(CASE WHEN side = 1 THEN ts END) OVER o AS mr FROM m
      WINDOW o AS (ORDER BY arrival_time, side, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
k AS (SELECT *, coalesce(CASE WHEN ml IS NOT NULL AND mr IS NOT NULL THEN ts * 1000 < least(ml, mr) * 1000 - 3001 END, false) AS late FROM w)
SELECT 'pair' AS kind, l.seq AS left_seq, r.seq AS right_seq, l.key, l.ts AS left_ts, r.ts AS right_ts
FROM k l JOIN k r ON l.key = r.key AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
WHERE l.side = 0 AND r.side = 1 AND NOT l.late AND NOT r.late
UNION ALL SELECT 'left_late', seq, NULL, key, ts, NULL FROM k WHERE side = 0 AND late
UNION ALL SELECT 'right_late', NULL, seq, key, NULL, ts FROM k WHERE side = 1 AND late
