-- uses: current_reports
WITH spaced AS (
    SELECT *, epoch_us(metrics_timestamp)
              - lag(epoch_us(metrics_timestamp)) OVER (PARTITION BY stream_id ORDER BY metrics_timestamp) AS gap_us
    FROM current_reports
)
SELECT stream_id, metrics_timestamp, interval_sec, gap_us / 1e6 AS since_previous_sec,
       coalesce(gap_us / 1e6 - interval_sec > 2.5, false) AS uncovered
FROM spaced
