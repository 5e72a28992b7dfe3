WITH messages AS (
    SELECT stream_id, sender_sid, floor(epoch(sent_at) / 10)::BIGINT AS slot FROM chat_messages
), slots AS (
    SELECT stream_id, slot, count(DISTINCT sender_sid) AS chatters FROM messages GROUP BY ALL
), surges AS (
    SELECT s.stream_id, s.slot, s.chatters, avg(b.chatters) AS baseline
    FROM slots s JOIN slots b ON b.stream_id = s.stream_id AND b.slot BETWEEN s.slot - 30 AND s.slot - 1
    GROUP BY ALL HAVING s.chatters >= 5 AND s.chatters >= 2 * baseline
), runs AS (
    SELECT *, slot - row_number() OVER (PARTITION BY stream_id ORDER BY slot) AS run FROM surges
)
SELECT stream_id, to_timestamp(min(slot) * 10) AS burst_start, to_timestamp(max(slot) * 10 + 10) AS burst_end,
       count(*) AS message_count, count(DISTINCT sender_sid) AS chatter_count, max(chatters) AS peak_chatters,
       arg_min(baseline, slot) AS baseline_chatters
FROM runs JOIN messages USING (stream_id, slot) GROUP BY stream_id, run
