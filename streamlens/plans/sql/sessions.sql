-- Each viewing session with the events that opened and closed it.
WITH calls AS (
    SELECT *, count(*) FILTER (action = 'disconnect')
              OVER (PARTITION BY sid ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS visit
    FROM (SELECT DISTINCT * FROM viewer_events)
), openings AS (
    SELECT * FROM calls WHERE action = 'join' AND stream_id <> ''
    QUALIFY row_number() OVER (PARTITION BY sid, visit, stream_id ORDER BY ts, seq) = 1
)
SELECT o.seq AS join_seq, o.sid, o.stream_id, o.ts AS joined_at, c.ts AS left_at, c.seq AS left_seq
FROM openings o LEFT JOIN calls c ON c.sid = o.sid AND c.visit = o.visit AND c.action = 'disconnect'
