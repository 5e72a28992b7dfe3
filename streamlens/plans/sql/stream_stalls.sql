WITH gaps AS (
    SELECT stream_id, received_at AS last_frame_at,
           lead(received_at) OVER (PARTITION BY stream_id ORDER BY received_at) AS resumed_at
    FROM frame_arrivals WHERE stream_id <> ''
), measured AS (
    SELECT *, (epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM frame_arrivals)))
               - epoch_us(last_frame_at)) / 1e6 AS gap_sec
    FROM gaps
)
SELECT * FROM measured WHERE gap_sec > 5
