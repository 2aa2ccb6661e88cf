SELECT l.key, l.seq AS left_seq, r.seq AS right_seq, l.ts AS left_ts, r.ts AS right_ts, r.n
FROM left_marks l JOIN right_marks r ON l.key = r.key AND r.ts BETWEEN l.ts - 2 AND l.ts + 2
