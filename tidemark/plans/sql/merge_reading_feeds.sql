WITH src AS (SELECT 'lines' AS feed, value FROM sensor_lines UNION ALL
             SELECT 'topic', utf8_replace(value) FROM (SELECT DISTINCT * FROM topic_records)
             WHERE topic = 'sensor-lines' AND coalesce(txn_state, '') <> 'aborted' AND value IS NOT NULL),
p AS (SELECT *, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM src),
q AS (SELECT *, CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS pts,
                CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS pvc FROM p),
d AS (SELECT 'stored' AS feed, id, ts, vc FROM (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)
      WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL
      UNION ALL SELECT feed, t[1], pts, pvc FROM q WHERE len(t) >= 3 AND pts IS NOT NULL AND pvc IS NOT NULL)
SELECT id, ts, vc, count(*) FILTER (feed = 'stored') AS n_stored, count(*) FILTER (feed = 'lines') AS n_lines,
       count(*) FILTER (feed = 'topic') AS n_topic FROM d GROUP BY id, ts, vc
