-- uses: sessions
SELECT stream_id, after_sec, count(*) AS sessions,
       count(*) FILTER (coalesce(left_at >= joined_at + to_seconds(after_sec), true)) AS stayed,
       stayed / count(*) AS retention
FROM sessions, (VALUES (10), (30), (60), (300), (1800)) AS lengths (after_sec)
WHERE joined_at + to_seconds(after_sec) <= (SELECT max(ts) FROM viewer_events)
GROUP BY stream_id, after_sec
