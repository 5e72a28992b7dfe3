-- uses: stripped_submissions
SELECT seq, stream_id, 'User_' || substring(sid, 1, 6) AS sender, message AS message_text, ts AS sent_at
FROM stripped_submissions WHERE stream_id <> '' AND message <> ''
