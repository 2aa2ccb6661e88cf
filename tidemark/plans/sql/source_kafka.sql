SELECT topic, kafka_partition, kafka_offset, kafka_time, utf8_replace(key) AS key, utf8_replace(value) AS value FROM topic_records
