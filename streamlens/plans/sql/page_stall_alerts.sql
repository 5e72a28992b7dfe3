-- uses: page_events
WITH marks AS (
    SELECT *, max(received_at) OVER (PARTITION BY page_id) AS page_end FROM page_events
    QUALIFY is_shown OR event_name = 'connect'
)
SELECT receipt_id, page_id, page_stream_id, received_at AS last_frame_at, received_at + INTERVAL 6 SECOND AS alert_at,
       lead(received_at) OVER in_order AS cleared_at, lead(event_name) OVER in_order AS cleared_by
FROM marks WINDOW in_order AS (PARTITION BY page_id ORDER BY n)
QUALIFY is_shown AND coalesce(cleared_at, page_end) > alert_at
