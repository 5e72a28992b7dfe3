-- Every row of the metrics topic as typed columns, repeats included.
WITH texts AS (
    -- DuckDB replaces invalid bytes by '?', so real question marks are escaped beforehand.
    SELECT *, coalesce(try(decode(record_value)), replace(decode(unhex(replace(replace(
        regexp_replace(hex(record_value), '(..)', '\1 ', 'g'), '3F ', hex('\' || 'u003f')), ' ', '')), 'replace'),
        '?', chr(65533))) AS text
    FROM metrics_log
), documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS j FROM texts
), typed AS (
    SELECT kafka_partition AS log_partition, kafka_offset AS log_offset,
           j ->> 'stream_id' AS stream_id,
           try_cast((j -> 'timestamp')::VARCHAR AS DOUBLE) AS epoch_sec,
           try_cast((j -> 'interval_sec')::VARCHAR AS DOUBLE) AS interval_sec,
           CASE WHEN json_type(j, 'frame_count') LIKE '%INT' THEN try_cast(j ->> 'frame_count' AS INT) END
               AS frame_count,
           try_cast((j -> 'processing_fps')::VARCHAR AS DOUBLE) AS processing_fps,
           try_cast((j -> 'average_latency_ms')::VARCHAR AS DOUBLE) AS average_latency_ms,
           try_cast((j -> 'average_processing_time_ms')::VARCHAR AS DOUBLE) AS average_processing_time_ms,
           try_cast((j -> 'average_frame_kbytes')::VARCHAR AS DOUBLE) AS average_frame_kbytes,
           CASE WHEN json_type(j, 'viewer_count') LIKE '%INT' THEN try_cast(j ->> 'viewer_count' AS INT) END
               AS viewer_count,
           try_cast((j -> 'latency_stddev_ms')::VARCHAR AS DOUBLE) AS latency_stddev_ms,
           CASE WHEN json_type(j, 'kafka_last_offset') LIKE '%INT'
                THEN try_cast(j ->> 'kafka_last_offset' AS BIGINT) END AS kafka_last_offset,
           CASE WHEN json_type(j, 'kafka_partition') LIKE '%INT'
                THEN try_cast(j ->> 'kafka_partition' AS INT) END AS kafka_partition,
           arrived_at
    FROM documents
)
SELECT * EXCLUDE (arrived_at),
       CASE WHEN epoch_sec >= 0 AND epoch_sec < 253402300800 THEN to_timestamp(epoch_sec) END AS event_timestamp,
       arrived_at AS ingestion_time
FROM typed
