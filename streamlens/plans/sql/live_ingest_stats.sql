-- uses: checked_chat, checked_reports
SELECT writer, time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start,
       count(*) - count(reject_reason) AS processed_count, count(reject_reason) AS error_count
FROM (SELECT 'chat' AS writer, arrived_at, reject_reason FROM checked_chat
      UNION ALL SELECT 'metrics', arrived_at, reject_reason FROM checked_reports)
GROUP BY ALL
