-- uses: received_frames
SELECT sid, stream_id, time_bucket(INTERVAL 1 SECOND, received_at) AS second_start, count(*) AS frames_received
FROM received_frames GROUP BY ALL
