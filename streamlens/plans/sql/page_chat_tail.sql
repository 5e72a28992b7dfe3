-- uses: own_chat
WITH firsts AS (
    FROM own_chat QUALIFY n = min(n) OVER (PARTITION BY page_id, message_id)
), newest AS (
    FROM firsts QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY n DESC) <= 20
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY n)::INT AS tail_position,
       receipt_id, message_id, sender, message_text,
       CASE WHEN epoch_sec > 0 AND epoch_sec < 253402300800
            THEN strftime(to_timestamp(epoch_sec) AT TIME ZONE 'UTC', '%H:%M') END AS time_label
FROM newest
