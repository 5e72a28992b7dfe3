-- uses: checked_chat
SELECT DISTINCT kafka_partition, kafka_offset, reject_reason, record_value
FROM checked_chat WHERE reject_reason IS NOT NULL
