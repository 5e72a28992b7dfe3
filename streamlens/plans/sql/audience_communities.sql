-- uses: audience_overlap
WITH RECURSIVE links AS (
    SELECT unnest([stream_a, stream_b]) AS here, unnest([stream_b, stream_a]) AS there
    FROM audience_overlap WHERE shared_viewers >= 2
), reachable (stream_id, other) AS (
    SELECT stream_id, stream_id FROM viewer_events WHERE action = 'join' AND stream_id <> ''
    UNION
    SELECT stream_id, there FROM reachable JOIN links ON here = other
)
SELECT stream_id, min(other) AS community_id, count(*) AS community_size FROM reachable GROUP BY stream_id
