-- uses: sessions
WITH effects AS (
    SELECT DISTINCT *, seq IN (SELECT join_seq FROM sessions) AS opens,
           (SELECT count(*)::INT FROM sessions WHERE left_seq = seq) AS sessions_closed
    FROM viewer_events
)
SELECT seq, sid,
       CASE WHEN action = 'join' AND coalesce(stream_id, '') = '' THEN 'no_stream_id'
            WHEN action = 'join' THEN if(opens, 'joined', 'already_joined')
            WHEN action = 'disconnect' THEN if(sessions_closed > 0, 'left', 'not_joined')
            ELSE 'unknown_action' END AS outcome,
       sessions_closed
FROM effects
