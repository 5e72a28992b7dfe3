-- uses: own_chat
SELECT * EXCLUDE (epoch_sec, n) FROM own_chat QUALIFY n = min(n) OVER (PARTITION BY page_id, message_id)
