-- uses: stripped_submissions
SELECT seq, lag(seq) OVER same_content AS repeats_seq,
       (epoch_us(ts) - lag(epoch_us(ts)) OVER same_content) / 1e3 AS gap_ms, sid, stream_id, message AS message_text
FROM stripped_submissions WHERE stream_id <> '' AND message <> ''
WINDOW same_content AS (PARTITION BY sid, stream_id, message ORDER BY ts, seq)
QUALIFY gap_ms <= 2000
