-- Every row of the chat topic with its JSON, the writer's verdict and its stored form, repeats included.
WITH texts AS (
    SELECT *, try(decode(record_value)) AS text FROM chat_log
), documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS j FROM texts
), converted AS (
    SELECT *, regexp_replace(j ->> 'stream_id', '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
                  AS stream_id,
           coalesce(substring(j ->> 'sender', 1, 40), 'Unknown') AS sender_sid,
           coalesce(j ->> 'text', '') AS message_text,
           try_cast(j ->> 'timestamp' AS DOUBLE) AS seconds,
           CASE WHEN seconds >= 0 AND seconds < 253402300800 THEN to_timestamp(seconds) END AS sent_at
    FROM documents
)
SELECT *, CASE WHEN coalesce(octet_length(record_value), 0) = 0 THEN 'empty'
               WHEN text IS NULL THEN 'bad_utf8'
               WHEN j IS NULL THEN 'bad_json'
               WHEN coalesce((j -> 'stream_id')::VARCHAR, 'null') IN ('null', '""', '0', '0.0', 'false', '[]', '{}')
                   THEN 'no_stream_id'
               WHEN NOT list_has_all(json_keys(j), ['sender', 'text', 'timestamp']) THEN 'missing_field'
               WHEN stream_id = '' THEN 'blank_stream_id'
               WHEN sent_at IS NULL THEN 'bad_timestamp'
               WHEN length(stream_id) > 255 OR strlen(message_text) > 65535 THEN 'too_long' END AS reject_reason
FROM converted
