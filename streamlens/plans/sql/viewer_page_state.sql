-- uses: page_events
SELECT page_id, max(received_at) AS last_seen_at,
       CASE WHEN count(*) FILTER (is_shown) = 0 THEN 'waiting'
            WHEN last_seen_at > max(received_at) FILTER (is_shown) + INTERVAL 5 SECOND THEN 'paused'
            ELSE 'receiving' END AS status,
       count(*) FILTER (is_shown) AS frames_shown, coalesce(arg_max(frame_latency, n), 0) AS latency_ms,
       coalesce(arg_max(payload.viewer_count, n)
                FILTER (event_name = 'viewer_count_update' AND payload.stream_id = page_stream_id), 0) AS viewer_count
FROM (FROM page_events QUALIFY connects = max(connects) OVER (PARTITION BY page_id))
GROUP BY page_id
