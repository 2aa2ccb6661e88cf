WITH m AS (SELECT kafka_partition, kafka_offset, kafka_time, utf8_replace(value) AS message FROM topic_records
           WHERE topic = 'messages' AND value IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY message ORDER BY kafka_time, kafka_partition, kafka_offset) AS n FROM m)
SELECT kafka_partition, kafka_offset, message, n FROM c
