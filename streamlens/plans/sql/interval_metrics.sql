-- uses: stream_frames, sessions
WITH starts AS (
    SELECT stream_id, epoch_us(min(seen_at)) AS start_us
    FROM (SELECT stream_id, received_at AS seen_at FROM stream_frames
          UNION ALL SELECT stream_id, joined_at FROM sessions)
    GROUP BY stream_id
), frames AS (
    SELECT *, (greatest(epoch_us(received_at), start_us + 100000) // 5000000 + 1) * 5000000 AS report_us,
           row_number() OVER in_order AS n,
           stddev_samp(latency_us) OVER (in_order ROWS 29 PRECEDING) AS jitter_us
    FROM stream_frames JOIN starts USING (stream_id)
    WINDOW in_order AS (PARTITION BY stream_id ORDER BY received_at, kafka_partition, kafka_offset)
), reports AS (
    SELECT stream_id, make_timestamptz(report_us) AS report_time, count(*) AS frames,
           report_us - coalesce(lag(report_us) OVER (PARTITION BY stream_id ORDER BY report_us), start_us)
               AS elapsed_us,
           sum(latency_us) AS latency_us, sum(processing_us) AS processing_us, sum(frame_bytes) AS frame_bytes,
           arg_max((jitter_us, kafka_offset, kafka_partition), n) AS last_frame
    FROM frames GROUP BY stream_id, report_us, start_us
)
SELECT stream_id, report_time, floor(elapsed_us / 1000 + 0.5) / 1000 AS interval_sec, frames::INT AS frame_count,
       floor(frames * 100000000 / elapsed_us + 0.5) / 100 AS processing_fps,
       floor(latency_us / (frames * 10) + 0.5) / 100 AS average_latency_ms,
       floor(processing_us / frames + 0.5) / 1000 AS average_processing_time_ms,
       floor(frame_bytes * 100 / (frames * 1024) + 0.5) / 100 AS average_frame_kbytes,
       (SELECT count(*)::INT FROM sessions s
        WHERE s.stream_id = r.stream_id AND joined_at < report_time AND coalesce(left_at >= report_time, true))
           AS viewer_count,
       floor(last_frame[1] / 10 + 0.5) / 100 AS latency_stddev_ms,
       last_frame[2] AS kafka_last_offset, last_frame[3] AS kafka_partition
FROM reports r
