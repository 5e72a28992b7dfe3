-- uses: windowed_reports
SELECT log_partition AS kafka_partition, log_offset AS kafka_offset, stream_id, event_timestamp, cutoff,
       count(DISTINCT window_start)::INT AS windows_lost
FROM windowed_reports WHERE window_end <= cutoff GROUP BY ALL
