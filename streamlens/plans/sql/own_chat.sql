-- The chat receipts that each page accepts, numbered in order of arrival.
SELECT page_id, payload.message_id, receipt_id, received_at, coalesce(nullif(payload.sender, ''), 'User') AS sender,
       payload.message_text, payload.epoch_sec,
       row_number() OVER (PARTITION BY page_id ORDER BY received_at, receipt_id) AS n
FROM page_receipts
WHERE event_name = 'new_chat_message' AND payload.message_id <> ''
  AND payload.stream_id <> '' AND payload.stream_id = page_stream_id
