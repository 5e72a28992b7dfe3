-- uses: sessions
SELECT stream_id, (count(*) FILTER (left_at IS NULL))::INT AS viewers_now,
       (count(*) FILTER (joined_at < chosen AND coalesce(left_at >= chosen, true)))::INT AS viewers_then
FROM (SELECT *, TIMESTAMPTZ '2025-06-15 00:00:00+00' AS chosen FROM sessions) GROUP BY stream_id
