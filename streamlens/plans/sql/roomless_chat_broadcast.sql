-- uses: stripped_submissions
SELECT seq, sid || printf('%d.%06d', epoch_us(ts) // 1000000, epoch_us(ts) % 1000000) AS id,
       substring(sid, 1, 6) AS sender, message AS message_text, ts AS sent_at
FROM stripped_submissions WHERE message <> ''
