-- uses: checked_chat
SELECT DISTINCT kafka_partition || '-' || kafka_offset AS id, j ->> 'stream_id' AS stream_id,
       j ->> 'sender' AS sender, j ->> 'text' AS message_text,
       try_cast((j -> 'timestamp')::VARCHAR AS DOUBLE) AS epoch_sec, arrived_at
FROM checked_chat WHERE json_type(j) = 'OBJECT'
