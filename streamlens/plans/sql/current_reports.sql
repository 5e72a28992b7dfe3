-- The stored row with the largest id for each stream and report time.
SELECT * FROM stream_metrics QUALIFY id = max(id) OVER (PARTITION BY stream_id, metrics_timestamp)
