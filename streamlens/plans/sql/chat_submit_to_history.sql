-- uses: chat_intake_publish
WITH newest AS (
    SELECT * FROM chat_intake_publish WHERE length(stream_id) <= 255 AND strlen(message_text) <= 65535
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY sent_at DESC, sender DESC, message_text DESC) <= 100
)
SELECT stream_id,
       row_number() OVER (PARTITION BY stream_id ORDER BY sent_at, sender, message_text)::INT AS history_position,
       sender, message_text, sent_at
FROM newest
