-- Each receipt with its place on the page, the connects so far, and the latency of a shown frame.
SELECT *, row_number() OVER in_order AS n, count(*) FILTER (event_name = 'connect') OVER in_order AS connects,
       event_name = 'video_frame' AND payload.image <> '' AS is_shown,
       CASE WHEN is_shown
            THEN coalesce(payload.latency, (epoch_us(received_at) - round(payload.epoch_sec * 1e6)) / 1e3)
       END AS frame_latency
FROM page_receipts WINDOW in_order AS (PARTITION BY page_id ORDER BY received_at, receipt_id)
