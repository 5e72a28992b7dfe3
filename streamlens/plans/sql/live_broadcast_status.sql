-- uses: broadcasts
WITH calls AS (
    SELECT DISTINCT c.*, b.stream_id AS on_air, b.start_seq = c.seq AS opens
    FROM control_events c LEFT JOIN broadcasts b
      ON b.producer_id = c.producer_id AND (b.started_at, b.start_seq) <= (c.ts, c.seq)
     AND (b.ended_at IS NULL OR (c.ts, c.seq) <= (b.ended_at, b.end_seq))
)
SELECT seq, 0 AS emit_index, producer_id, ts, action IN ('connect', 'start') AND on_air IS NOT NULL AS active,
       CASE WHEN action = 'start' AND NOT opens THEN 'Producer already active' WHEN action = 'fail' THEN error
            WHEN action = 'source_end' THEN 'Stream ended unexpectedly' END AS error,
       CASE WHEN action <> 'stop' THEN on_air END AS stream_id
FROM calls WHERE action = 'connect' OR (action IN ('start', 'stop', 'fail', 'source_end') AND on_air IS NOT NULL)
UNION ALL
SELECT seq, 1, producer_id, ts, false, 'Stream ended unexpectedly', on_air
FROM calls WHERE action = 'fail' AND on_air IS NOT NULL
