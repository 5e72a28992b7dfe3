SELECT false AS is_old, * FROM chat_messages
UNION ALL BY NAME
SELECT true AS is_old, '' AS stream_id, * FROM chat_messages_old
