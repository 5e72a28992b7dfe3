-- uses: stream_stalls, sessions
WITH meetings AS (
    SELECT *, joined_at < last_frame_at AND coalesce(left_at >= last_frame_at, true) AS is_hit,
           epoch_us(least(left_at, resumed_at)) - epoch_us(greatest(joined_at, last_frame_at)) AS overlap_us
    FROM stream_stalls LEFT JOIN sessions USING (stream_id) WHERE resumed_at IS NOT NULL
)
SELECT stream_id, last_frame_at, resumed_at, count(*) FILTER (is_hit) AS viewers_hit,
       count(*) FILTER (is_hit AND left_at < resumed_at) AS viewers_left,
       coalesce(sum(overlap_us) FILTER (sid IS NOT NULL AND overlap_us > 0), 0) / 1e6 AS stalled_viewer_sec
FROM meetings GROUP BY ALL
