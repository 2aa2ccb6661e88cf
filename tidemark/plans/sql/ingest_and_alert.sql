WITH src AS (SELECT * FROM sensor_lines), p AS (SELECT *, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM src),
q AS (SELECT *, CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS pts,
                CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS pvc FROM p),
v AS (SELECT *, coalesce(len(t) >= 3 AND pts IS NOT NULL AND pvc IS NOT NULL, false) AS ok FROM q)
SELECT seq, CASE WHEN ok THEN t[1] END AS id, CASE WHEN ok THEN pts END AS ts, CASE WHEN ok THEN pvc END AS vc,
       CASE WHEN NOT ok THEN 'rejected' WHEN pvc > 10 THEN 'alert' ELSE 'normal' END AS status FROM v
