-- The arrivals that belong to a stream, with their latency.
SELECT *, coalesce(epoch_us(received_at) - epoch_us(produced_at), 0) AS latency_us
FROM frame_arrivals WHERE stream_id <> ''
