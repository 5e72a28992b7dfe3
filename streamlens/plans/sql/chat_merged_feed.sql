-- uses: chat_history, checked_chat
WITH loaded AS (
    SELECT h.stream_id, history_position AS place, 'history' AS origin, sender, h.message_text,
           coalesce(kafka_partition || '-' || kafka_offset, printf('%.6f', epoch_sec) || '-' || sender) AS message_id
    FROM chat_history h JOIN chat_messages USING (id)
), live AS (
    SELECT DISTINCT j ->> 'stream_id' AS stream_id, 'live' AS origin, j ->> 'sender' AS sender,
           j ->> 'text' AS message_text, kafka_partition || '-' || kafka_offset AS message_id,
           arrived_at, kafka_partition, kafka_offset
    FROM checked_chat WHERE json_type(j, 'stream_id') = 'VARCHAR' AND (j ->> 'stream_id') <> ''
), feed AS (
    SELECT *, row_number() OVER (panel ORDER BY origin, place, arrived_at, kafka_partition, kafka_offset) AS n,
           CASE WHEN bool_or(origin = 'live') OVER panel THEN greatest(count(*) OVER panel - 20, 0) ELSE 0 END AS cut
    FROM (FROM loaded UNION ALL BY NAME FROM live ANTI JOIN loaded USING (stream_id, message_id))
    WINDOW panel AS (PARTITION BY stream_id)
)
SELECT stream_id, (n - cut)::INT AS feed_position, message_id, origin,
       coalesce(nullif(sender, ''), 'User') AS sender, message_text
FROM feed WHERE n > cut
