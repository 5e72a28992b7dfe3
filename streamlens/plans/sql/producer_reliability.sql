-- uses: broadcasts
WITH top_errors AS (
    SELECT producer_id, error AS top_error FROM broadcasts WHERE end_action = 'fail' AND error <> ''
    GROUP BY producer_id, error
    QUALIFY row_number() OVER (PARTITION BY producer_id ORDER BY count(*) DESC, error) = 1
)
SELECT producer_id, count(start_seq) AS broadcasts, count(*) FILTER (end_action = 'stop') AS stopped,
       count(*) FILTER (end_action = 'fail') AS failed, count(*) FILTER (end_action = 'source_end') AS source_ended,
       count(start_seq) > count(end_seq) AS active_now, coalesce(sum(duration_sec), 0) AS on_air_sec, top_error
FROM (SELECT DISTINCT producer_id FROM control_events)
LEFT JOIN broadcasts USING (producer_id) LEFT JOIN top_errors USING (producer_id)
GROUP BY producer_id, top_error
