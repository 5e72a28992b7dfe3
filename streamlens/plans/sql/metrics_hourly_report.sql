-- uses: hourly_rollup_upsert
SELECT strftime(hour_start AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour, stream_id,
       hourly_avg_fps, hourly_max_viewers, hourly_avg_latency,
       row_number() OVER (ORDER BY hour_start, stream_id) AS row_position
FROM hourly_rollup_upsert
