-- uses: sessions
SELECT *, (sum(viewer_change) OVER (PARTITION BY stream_id ORDER BY ts, seq))::INT AS viewer_count
FROM (SELECT stream_id, join_seq AS seq, joined_at AS ts, sid, 1 AS viewer_change FROM sessions
      UNION ALL SELECT stream_id, left_seq, left_at, sid, -1 FROM sessions WHERE left_at IS NOT NULL)
