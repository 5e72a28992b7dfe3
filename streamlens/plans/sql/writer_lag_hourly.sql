WITH stored AS (
    SELECT *, (epoch_us(created_at) - epoch_us(made_at)) / 1e6 AS lag_sec
    FROM (SELECT 'chat' AS writer, sent_at AS made_at, created_at FROM chat_messages
          UNION ALL SELECT 'metrics', metrics_timestamp, created_at FROM stream_metrics)
)
SELECT writer, time_bucket(INTERVAL 1 HOUR, made_at) AS hour_start, count(*) AS stored_rows,
       avg(lag_sec) AS avg_lag_sec, max(lag_sec) AS max_lag_sec, count(*) FILTER (lag_sec > 60) AS overdue_rows
FROM stored GROUP BY ALL
