-- uses: stream_frames, sessions
-- Each frame once for every session that was sent it.
SELECT s.join_seq, s.sid, f.*
FROM stream_frames f JOIN sessions s
  ON s.stream_id = f.stream_id AND s.joined_at < f.received_at AND f.received_at <= coalesce(s.left_at, 'infinity')
