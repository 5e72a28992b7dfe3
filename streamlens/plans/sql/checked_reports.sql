-- Every row of the metrics topic with the writer's verdict and converted fields, repeats included.
WITH fields (place, name, kind) AS (
    VALUES (1, 'stream_id', 'text'), (2, 'timestamp', 'instant'), (3, 'interval_sec', 'double'),
           (4, 'frame_count', 'int'), (5, 'processing_fps', 'double'), (6, 'average_latency_ms', 'double'),
           (7, 'average_processing_time_ms', 'double'), (8, 'average_frame_kbytes', 'double'),
           (9, 'viewer_count', 'int'), (10, 'latency_stddev_ms', 'double'),
           (11, 'kafka_last_offset', 'bigint'), (12, 'kafka_partition', 'int')
), documents AS (
    SELECT DISTINCT kafka_partition, kafka_offset,
           CASE WHEN json_valid(decode(record_value, 'ignore')) THEN decode(record_value, 'ignore')::JSON END AS j
    FROM metrics_log
), cells AS (
    SELECT *, nullif(json_type(j, name), 'NULL') AS json_kind, j ->> name AS text,
           CASE WHEN json_kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                WHEN json_kind = 'VARCHAR' AND kind LIKE '%int' AND NOT regexp_full_match(text, '\s*[+-]?\d+\s*')
                    THEN NULL
                ELSE try_cast(text AS DOUBLE) END AS number,
           CASE kind WHEN 'text' THEN length(text) <= 255
                     WHEN 'instant' THEN number >= 0 AND number < 253402300800
                     WHEN 'double' THEN isfinite(number)
                     WHEN 'int' THEN try_cast(trunc(number) AS INT) IS NOT NULL
                     ELSE try_cast(trunc(number) AS BIGINT) IS NOT NULL END AS converts
    FROM documents, fields
), records AS (
    SELECT kafka_partition, kafka_offset, any_value(json_type(j)) AS json_kind,
           list(name ORDER BY place) FILTER (json_kind IS NULL AND name <> 'latency_stddev_ms') AS missing,
           bool_or(json_kind IS NOT NULL AND converts IS NOT TRUE) AS has_bad_value,
           any_value(text) FILTER (name = 'stream_id') AS stream_id,
           map(list(name), list(CASE WHEN converts THEN number END)) AS numbers
    FROM cells GROUP BY kafka_partition, kafka_offset
)
SELECT kafka_partition, kafka_offset, arrived_at, record_value, stream_id, numbers,
       CASE WHEN json_kind IS NULL THEN 'bad_json' WHEN json_kind <> 'OBJECT' THEN 'not_an_object'
            WHEN missing IS NOT NULL THEN 'missing_field' WHEN has_bad_value THEN 'bad_value' END AS reject_reason,
       CASE WHEN reject_reason = 'missing_field' THEN missing ELSE [] END AS missing_fields
FROM metrics_log JOIN records USING (kafka_partition, kafka_offset)
