-- uses: storable_reports, current_reports
WITH published AS (
    SELECT * EXCLUDE (log_partition, log_offset, arrived_at) FROM storable_reports
    QUALIFY row_number() OVER (
        PARTITION BY stream_id, metrics_timestamp ORDER BY arrived_at DESC, log_partition DESC, log_offset DESC
    ) = 1
)
SELECT p.*, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'replaced' END AS merge_action
FROM published p LEFT JOIN current_reports s USING (stream_id, metrics_timestamp)
UNION ALL
SELECT * EXCLUDE (id, created_at), 'kept'
FROM current_reports ANTI JOIN published USING (stream_id, metrics_timestamp)
