-- uses: checked_reports
SELECT DISTINCT r.kafka_partition AS log_partition, r.kafka_offset AS log_offset, arrived_at, stream_id,
       to_timestamp(numbers['timestamp']) AS metrics_timestamp,
       numbers['interval_sec'] AS interval_sec,
       trunc(numbers['frame_count'])::INT AS frame_count,
       numbers['processing_fps'] AS processing_fps,
       numbers['average_latency_ms'] AS average_latency_ms,
       numbers['average_processing_time_ms'] AS average_processing_time_ms,
       numbers['average_frame_kbytes'] AS average_frame_kbytes,
       trunc(numbers['viewer_count'])::INT AS viewer_count,
       numbers['latency_stddev_ms'] AS latency_stddev_ms,
       trunc(numbers['kafka_last_offset'])::BIGINT AS kafka_last_offset,
       trunc(numbers['kafka_partition'])::INT AS kafka_partition
FROM checked_reports r WHERE reject_reason IS NULL
