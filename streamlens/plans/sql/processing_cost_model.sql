WITH fitted AS (
    SELECT kafka_partition, count(*) AS frame_count,
           count(DISTINCT frame_bytes) > 1 AS sizes_vary, count(DISTINCT processing_us) > 1 AS costs_vary,
           regr_intercept(processing_us, frame_bytes / 1024) AS intercept,
           regr_slope(processing_us, frame_bytes / 1024) AS slope, corr(processing_us, frame_bytes) AS correlation
    FROM frame_arrivals GROUP BY kafka_partition
)
SELECT kafka_partition, frame_count, CASE WHEN sizes_vary THEN intercept END AS base_us,
       CASE WHEN sizes_vary THEN slope END AS us_per_kbyte,
       CASE WHEN sizes_vary AND costs_vary THEN correlation * correlation END AS r_squared
FROM fitted
