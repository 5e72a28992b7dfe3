-- uses: sessions
WITH busy AS (
    SELECT joined_at AS since, coalesce(left_at, 'infinity') AS until FROM sessions WHERE until > since
    UNION ALL SELECT min(ts), min(ts) FROM viewer_events
    UNION ALL SELECT max(ts), max(ts) FROM viewer_events
), gaps AS (
    SELECT max(until) OVER (ORDER BY since, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS idle_from,
           since AS idle_until
    FROM busy QUALIFY idle_from < idle_until
)
SELECT *, (epoch_us(idle_until) - epoch_us(idle_from)) / 1e6 AS idle_sec FROM gaps
