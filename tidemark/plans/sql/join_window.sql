SELECT l.key, l.seq AS left_seq, r.seq AS right_seq, l.ts AS left_ts, r.ts AS right_ts, to_timestamp(floor(l.ts / 5) * 5) AS window_start
FROM left_marks l JOIN right_marks r ON l.key = r.key AND floor(l.ts / 5) = floor(r.ts / 5)
WHERE l.ts IS NOT NULL AND r.ts IS NOT NULL
