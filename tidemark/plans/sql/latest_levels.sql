WITH src AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_time, utf8_replace(value) AS value FROM topic_records
             WHERE topic = 'sensor-lines' AND coalesce(txn_state, '') <> 'aborted' AND value IS NOT NULL),
p AS (SELECT *, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM src),
q AS (SELECT *, CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS pts,
                CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS pvc FROM p)
SELECT t[1] AS id, max(pts) AS ts, arg_max(pvc, o) AS vc, arg_max(kafka_partition, o) AS kafka_partition, arg_max(kafka_offset, o) AS kafka_offset
FROM (SELECT *, (pts, kafka_time, kafka_partition, kafka_offset) AS o FROM q WHERE len(t) >= 3 AND pts IS NOT NULL AND pvc IS NOT NULL) GROUP BY t[1]
