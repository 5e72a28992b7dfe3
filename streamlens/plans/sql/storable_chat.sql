-- uses: checked_chat
SELECT DISTINCT kafka_partition, kafka_offset, stream_id, sender_sid, message_text, sent_at
FROM checked_chat WHERE reject_reason IS NULL
