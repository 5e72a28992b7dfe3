-- uses: live_viewer_counts
WITH steps AS (
    SELECT stream_id, ts AS valid_from, arg_max(viewer_count, seq) AS viewers
    FROM live_viewer_counts GROUP BY stream_id, ts
    QUALIFY viewers IS DISTINCT FROM lag(viewers) OVER (PARTITION BY stream_id ORDER BY ts)
)
SELECT stream_id, valid_from, lead(valid_from) OVER (PARTITION BY stream_id ORDER BY valid_from) AS valid_until,
       viewers AS viewer_count
FROM steps
