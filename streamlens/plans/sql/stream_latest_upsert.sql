-- uses: storable_reports
SELECT * EXCLUDE (log_partition, log_offset, arrived_at) FROM storable_reports
QUALIFY row_number() OVER (
    PARTITION BY stream_id ORDER BY metrics_timestamp DESC, log_partition DESC, log_offset DESC
) = 1
