SELECT DISTINCT kafka_partition, kafka_offset, topic, record_key, record_value, arrived_at
FROM chat_log l
WHERE coalesce(
    kafka_offset > (SELECT max(kafka_offset) FROM chat_messages m WHERE m.kafka_partition = l.kafka_partition), true
)
