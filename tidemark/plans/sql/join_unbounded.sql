SELECT l.id, l.seq AS left_seq, r.seq AS right_seq, l.a, r.b, r.n, greatest(l.arrival_time, r.arrival_time) AS emitted_at
FROM pair_left l JOIN pair_right r ON l.id = r.id
