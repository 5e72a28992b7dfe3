-- uses: page_events
WITH RECURSIVE meter (page_id, n, since_us, frames, frame_count, elapsed_us) AS (
    SELECT page_id, 0::BIGINT, epoch_us(received_at), 0, NULL::INT, NULL::BIGINT FROM page_events WHERE n = 1
    UNION ALL
    SELECT page_id, n, if(reads OR event_name = 'connect', now_us, since_us),
           if(reads OR event_name = 'connect', 0, counted), if(reads, counted, NULL), now_us - since_us
    FROM (SELECT e.page_id, e.n, event_name, since_us, epoch_us(received_at) AS now_us,
                 frames + if(is_shown, 1, 0) AS counted, is_shown AND now_us - since_us >= 1000000 AS reads
          FROM meter m JOIN page_events e ON e.page_id = m.page_id AND e.n = m.n + 1)
)
SELECT receipt_id, page_id, received_at, frame_count, elapsed_us / 1e6 AS elapsed_sec,
       floor(frame_count * 1e7 / elapsed_us + 0.5) / 10 AS fps
FROM meter JOIN page_events USING (page_id, n) WHERE frame_count IS NOT NULL
