WITH m AS (SELECT kafka_partition, kafka_offset, kafka_time, utf8_replace(value) AS message FROM topic_records
           WHERE topic = 'messages' AND value IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY message ORDER BY kafka_time, kafka_partition, kafka_offset) AS n FROM m),
x AS (SELECT message, n, kafka_time, floor(epoch_us(kafka_time) / 3000000) * 3000000 - k * 3000000 AS ws FROM c, (VALUES (0), (1)) t(k))
SELECT make_timestamp(CAST(ws AS BIGINT)) AS window_start, make_timestamp(CAST(ws AS BIGINT) + 5000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY ws ORDER BY n DESC, message) AS INTEGER) AS rank, message, n
FROM x WHERE ws <= epoch_us(kafka_time) AND epoch_us(kafka_time) < ws + 5000000
