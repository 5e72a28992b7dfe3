WITH newest AS (
    SELECT * FROM chat_messages
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY sent_at DESC, id DESC) <= 100
)
SELECT stream_id, row_number() OVER (PARTITION BY stream_id ORDER BY sent_at, id)::INT AS history_position,
       id, sender_sid AS sender, message_text, epoch_us(sent_at) / 1e6 AS epoch_sec
FROM newest
