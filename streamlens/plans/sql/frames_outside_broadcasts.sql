-- uses: broadcasts, stream_frames
WITH frames AS (
    SELECT stream_id, CASE WHEN NOT EXISTS (
        FROM broadcasts b
        WHERE b.stream_id = f.stream_id AND started_at <= received_at AND coalesce(received_at < ended_at, true)
    ) THEN received_at END AS outside_at
    FROM stream_frames f
)
SELECT stream_id, count(outside_at) AS outside_frames, count(*) AS total_frames,
       min(outside_at) AS first_outside_at, max(outside_at) AS last_outside_at
FROM frames GROUP BY stream_id HAVING outside_frames > 0
