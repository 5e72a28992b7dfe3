-- uses: sessions
WITH closed AS (
    SELECT * REPLACE (coalesce(left_at, (SELECT max(ts) FROM viewer_events)) AS left_at) FROM sessions
), stays AS (
    SELECT stream_id, hour_start, sid, greatest(joined_at, hour_start) AS since,
           least(left_at, hour_start + INTERVAL 1 HOUR) AS until
    FROM closed, generate_series(time_bucket(INTERVAL 1 HOUR, joined_at), left_at, INTERVAL 1 HOUR) AS h (hour_start)
    WHERE since < until
)
SELECT stream_id, hour_start, sum(epoch_us(until) - epoch_us(since)) / 1e6 AS watch_sec,
       count(DISTINCT sid) AS distinct_viewers,
       max((SELECT count(*)::INT FROM stays o
            WHERE o.stream_id = s.stream_id AND o.since <= s.since AND s.since < o.until)) AS peak_viewers
FROM stays s GROUP BY stream_id, hour_start
