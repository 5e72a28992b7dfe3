-- uses: parsed_reports
-- Each timed report once per health window, with the batch it arrived in and that batch's cutoff.
WITH timed AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, ingestion_time) AS batch_start
    FROM parsed_reports WHERE event_timestamp IS NOT NULL
), cutoffs AS (
    SELECT batch_start, max(max(event_timestamp)) OVER (
        ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 10 SECOND AS cutoff
    FROM timed GROUP BY batch_start
)
SELECT *, time_bucket(INTERVAL 10 SECOND, event_timestamp) - to_seconds(back) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end
FROM timed JOIN cutoffs USING (batch_start), (VALUES (0), (10), (20)) AS slides (back)
