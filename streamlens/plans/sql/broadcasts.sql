-- Each broadcast with the calls that opened and ended it.
WITH calls AS (
    SELECT *, count(*) FILTER (action IN ('stop', 'fail', 'source_end'))
              OVER (PARTITION BY producer_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS turn
    FROM (SELECT DISTINCT * FROM control_events)
), openings AS (
    SELECT *, count(*) OVER (PARTITION BY producer_id, turn) - 1 AS refused_starts FROM calls WHERE action = 'start'
    QUALIFY row_number() OVER (PARTITION BY producer_id, turn ORDER BY ts, seq) = 1
)
SELECT o.seq AS start_seq, o.producer_id, coalesce(nullif(o.stream_id, ''), o.default_stream_id) AS stream_id,
       o.ts AS started_at, e.ts AS ended_at, e.action AS end_action,
       CASE e.action WHEN 'fail' THEN e.error WHEN 'source_end' THEN 'Stream ended unexpectedly' END AS error,
       (epoch_us(e.ts) - epoch_us(o.ts)) / 1e6 AS duration_sec, o.refused_starts, e.seq AS end_seq
FROM openings o
LEFT JOIN calls e ON e.producer_id = o.producer_id AND e.turn = o.turn AND e.action IN ('stop', 'fail', 'source_end')
