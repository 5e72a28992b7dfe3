-- uses: storable_chat
SELECT id AS stored_id, kafka_partition, kafka_offset, stream_id, sender_sid, message_text, sent_at, false AS added
FROM chat_messages
UNION ALL
SELECT NULL, *, true FROM storable_chat ANTI JOIN chat_messages USING (kafka_partition, kafka_offset)
