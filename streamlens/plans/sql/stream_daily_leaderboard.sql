WITH audience AS (
    SELECT (metrics_timestamp AT TIME ZONE 'UTC')::DATE AS report_date, stream_id,
           max(viewer_count) AS peak_viewers, avg(processing_fps) AS avg_fps
    FROM stream_metrics GROUP BY ALL HAVING peak_viewers IS NOT NULL
), candidates AS (
    SELECT a.*, count(c.id) AS chat_count, count(DISTINCT c.sender_sid) AS chatter_count
    FROM audience a
    LEFT JOIN chat_messages c ON c.stream_id = a.stream_id AND (c.sent_at AT TIME ZONE 'UTC')::DATE = a.report_date
    GROUP BY ALL
)
SELECT report_date,
       row_number() OVER (PARTITION BY report_date ORDER BY peak_viewers DESC, chat_count DESC, stream_id)::INT
           AS day_rank,
       stream_id, peak_viewers, avg_fps, chat_count, chatter_count
FROM candidates QUALIFY day_rank <= 10
