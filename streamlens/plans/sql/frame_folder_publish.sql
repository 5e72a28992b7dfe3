SELECT file_path, string_split(file_path, '/')[-2] AS stream_id, modified_at AS produced_at,
       octet_length(file_content) AS frame_bytes, file_content AS frame
FROM frame_files
WHERE frame_bytes > 0 AND stream_id <> '' AND regexp_matches(file_path, '\.jpe?g$', 'i')
QUALIFY row_number() OVER (
    PARTITION BY stream_id, epoch_us(modified_at) * 30 // 1000000 ORDER BY modified_at, file_path
) = 1
