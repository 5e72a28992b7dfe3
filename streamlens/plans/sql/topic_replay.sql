SELECT kafka_partition, kafka_offset,
       row_number() OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) AS replay_index,
       arrived_at, try(decode(record_value)) AS value_text, octet_length(record_value)::INT AS value_bytes
FROM (SELECT DISTINCT * FROM chat_log)
