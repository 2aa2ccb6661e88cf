SELECT DISTINCT kafka_partition AS src_partition, kafka_offset AS src_offset, key, value, kafka_time
FROM topic_records WHERE topic = 'sensor-lines' AND coalesce(txn_state, '') <> 'aborted'
