-- uses: checked_chat
WITH passed AS (
    SELECT DISTINCT kafka_partition, kafka_offset, reject_reason, stream_id, sender_sid, message_text, sent_at
    FROM checked_chat l
    WHERE kafka_offset <= (SELECT max(kafka_offset) FROM chat_messages m WHERE m.kafka_partition = l.kafka_partition)
), compared AS (
    SELECT kafka_partition, kafka_offset, reject_reason IS NULL AS is_storable, count(m.id) AS stored_rows,
           bool_or(m.stream_id <> l.stream_id OR m.sender_sid <> l.sender_sid
                   OR m.message_text <> l.message_text OR m.sent_at <> l.sent_at) AS differs
    FROM passed l LEFT JOIN chat_messages m USING (kafka_partition, kafka_offset) GROUP BY ALL
)
SELECT kafka_partition, kafka_offset,
       CASE WHEN is_storable AND stored_rows = 0 THEN 'lost'
            WHEN NOT is_storable AND stored_rows > 0 THEN 'unexpected'
            WHEN differs THEN 'differs' WHEN stored_rows > 1 THEN 'duplicated' END AS finding,
       stored_rows
FROM compared WHERE finding IS NOT NULL
