-- Each submission once, with white space removed from both ends of its stream id and message.
SELECT DISTINCT seq, sid, ts,
       regexp_replace(COLUMNS('stream_id|message'), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
FROM chat_inputs
