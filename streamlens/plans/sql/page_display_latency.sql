-- uses: page_events
SELECT receipt_id, page_id, received_at,
       coalesce(last_value(frame_latency IGNORE NULLS) OVER (PARTITION BY page_id, connects ORDER BY n), 0)
           AS latency_ms,
       CASE WHEN payload.latency IS NOT NULL THEN 'reported' WHEN payload.epoch_sec IS NOT NULL THEN 'derived'
            ELSE 'carried' END AS latency_source
FROM page_events WHERE is_shown
