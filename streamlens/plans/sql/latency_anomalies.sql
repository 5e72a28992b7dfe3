WITH centered AS (
    SELECT id, stream_id, average_latency_ms, median(average_latency_ms) OVER (PARTITION BY stream_id) AS median_ms
    FROM stream_metrics WHERE average_latency_ms IS NOT NULL
), spread AS (
    SELECT *, median(abs(average_latency_ms - median_ms)) OVER (PARTITION BY stream_id) AS mad_ms FROM centered
)
SELECT *, (average_latency_ms - median_ms) / (1.4826 * mad_ms) AS score
FROM spread WHERE mad_ms > 0 AND abs(score) > 3.5
