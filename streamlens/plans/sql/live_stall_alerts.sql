-- uses: stream_stalls
SELECT stream_id, last_frame_at, last_frame_at + INTERVAL 5 SECOND AS alert_at, 'paused' AS status, 0::DOUBLE AS fps
FROM stream_stalls
