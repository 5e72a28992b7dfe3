-- uses: storable_reports, sessions
SELECT log_partition, log_offset, stream_id, metrics_timestamp AS report_time, viewer_count AS reported_viewers,
       (SELECT count(*)::INT FROM sessions s
        WHERE s.stream_id = r.stream_id AND joined_at < metrics_timestamp
          AND coalesce(left_at >= metrics_timestamp, true)) AS actual_viewers
FROM storable_reports r
