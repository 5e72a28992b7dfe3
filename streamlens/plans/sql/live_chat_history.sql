-- uses: chat_catch_up_merge
WITH ordered AS (
    SELECT *, count(*) OVER (PARTITION BY stream_id) AS messages,
           row_number() OVER (PARTITION BY stream_id ORDER BY sent_at, stored_id NULLS LAST,
                              kafka_partition NULLS LAST, kafka_offset NULLS LAST) AS n
    FROM chat_catch_up_merge
)
SELECT stream_id, (n - greatest(messages - 100, 0))::INT AS history_position, stored_id, kafka_partition, kafka_offset,
       sender_sid AS sender, message_text, sent_at
FROM ordered WHERE n > messages - 100
