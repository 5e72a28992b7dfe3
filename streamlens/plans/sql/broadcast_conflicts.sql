-- uses: broadcasts
WITH instants AS (
    SELECT stream_id, started_at AS since FROM broadcasts
    UNION SELECT stream_id, ended_at FROM broadcasts WHERE ended_at IS NOT NULL
), counted AS (
    SELECT *, (SELECT count(*) FROM broadcasts b
               WHERE b.stream_id = i.stream_id AND started_at <= since AND coalesce(since < ended_at, true))
              AS producers
    FROM instants i
), steps AS (
    FROM counted QUALIFY producers IS DISTINCT FROM lag(producers) OVER (PARTITION BY stream_id ORDER BY since)
)
SELECT stream_id, since, lead(since) OVER (PARTITION BY stream_id ORDER BY since) AS until, producers
FROM steps QUALIFY producers > 1
