-- uses: checked_reports
SELECT DISTINCT kafka_partition, kafka_offset, reject_reason, missing_fields, record_value
FROM checked_reports WHERE reject_reason IS NOT NULL
