-- uses: own_chat
WITH deliveries AS (
    SELECT r.page_stream_id AS stream_id, to_timestamp(floor(epoch(c.received_at) / 3600) * 3600) AS hour_start,
           CASE WHEN epoch_sec > 0 AND epoch_sec < 253402300800
                THEN epoch_us(c.received_at) - floor(epoch_sec)::BIGINT * 1000000
                     - round_even((epoch_sec - floor(epoch_sec)) * 1e6, 0)::BIGINT
           END AS latency_us
    FROM own_chat c JOIN page_receipts r USING (receipt_id)
    QUALIFY row_number() OVER (PARTITION BY c.page_id, message_id ORDER BY n) = 1
)
SELECT stream_id, hour_start, count(*) AS deliveries, count(latency_us) AS timed_deliveries,
       avg(latency_us) / 1e3 AS avg_latency_ms,
       list(latency_us ORDER BY latency_us NULLS LAST)[(50 * count(latency_us) + 99) // 100] / 1e3 AS p50_ms,
       list(latency_us ORDER BY latency_us NULLS LAST)[(95 * count(latency_us) + 99) // 100] / 1e3 AS p95_ms,
       max(latency_us) / 1e3 AS max_latency_ms
FROM deliveries GROUP BY ALL
