WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY stream_id) AS viewers
    FROM (SELECT DISTINCT sid, stream_id FROM viewer_events WHERE action = 'join' AND stream_id <> '')
)
SELECT a.stream_id AS stream_a, b.stream_id AS stream_b, count(*) AS shared_viewers,
       count(*) / (a.viewers + b.viewers - count(*)) AS jaccard
FROM members a JOIN members b ON a.sid = b.sid AND a.stream_id < b.stream_id
GROUP BY a.stream_id, b.stream_id, a.viewers, b.viewers
