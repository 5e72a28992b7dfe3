"""Schemas for the service's records, defined centrally so that no job relies on schema inference."""

LOG_POSITION = ("kafka_partition", "kafka_offset")

# Length limits for the text columns of the stored tables.
MAX_STREAM_ID_CHARS = 255
MAX_SENDER_CHARS = 40
MAX_TEXT_BYTES = 65_535

LOG_SCHEMA = """
    kafka_offset bigint, kafka_partition int, topic string,
    record_key binary, record_value binary, arrived_at timestamp
"""

# A record that a job has rejected and quarantined.
QUARANTINE_SCHEMA = "kafka_partition int, kafka_offset bigint, reject_reason string, record_value binary"

# Metrics collected by the video server per stream and reporting interval, mapped to their SQL types.
REPORT_MEASURES = {
    "interval_sec": "double",
    "frame_count": "int",
    "processing_fps": "double",
    "average_latency_ms": "double",
    "average_processing_time_ms": "double",
    "average_frame_kbytes": "double",
    "viewer_count": "int",
    "latency_stddev_ms": "double",
    "kafka_last_offset": "bigint",
    "kafka_partition": "int",
}
REPORT_MEASURE_COLUMNS = ", ".join(
    f"{name} {sql_type}" for name, sql_type in REPORT_MEASURES.items()
)

# A report payload on the metrics topic; `timestamp` is in epoch seconds.
REPORT_MESSAGE_SCHEMA = f"stream_id string, timestamp double, {REPORT_MEASURE_COLUMNS}"

# A validated report.
REPORT_SCHEMA = (
    f"stream_id string, metrics_timestamp timestamp, {REPORT_MEASURE_COLUMNS}"
)

# Columns of a stored chat message, excluding `id` and `stream_id`.
CHAT_BODY_SCHEMA = """
    sender_sid string, message_text string, sent_at timestamp,
    kafka_offset bigint, kafka_partition int, created_at timestamp
"""

TABLES = {
    "video_log": LOG_SCHEMA,
    "metrics_log": LOG_SCHEMA,
    "chat_log": LOG_SCHEMA,
    "stream_metrics": f"id bigint, {REPORT_SCHEMA}, created_at timestamp",
    "chat_messages": f"id bigint, stream_id string, {CHAT_BODY_SCHEMA}",
    "chat_messages_old": f"id bigint, {CHAT_BODY_SCHEMA}",
    "chat_inputs": "seq bigint, sid string, stream_id string, message string, ts timestamp",
    "viewer_events": "seq bigint, sid string, action string, stream_id string, ts timestamp",
    "frame_files": "file_path string, modified_at timestamp, file_bytes bigint, file_content binary",
    "frame_arrivals": """
        kafka_offset bigint, kafka_partition int, stream_id string, produced_at timestamp,
        received_at timestamp, processing_us bigint, frame_bytes bigint
    """,
    "control_events": """
        seq bigint, producer_id string, action string, stream_id string,
        default_stream_id string, error string, ts timestamp
    """,
    "page_receipts": """
        receipt_id bigint, page_id bigint, page_stream_id string, received_at timestamp, event_name string,
        payload struct<
            stream_id string, image string, latency double, epoch_sec double, viewer_count int,
            message_id string, sender string, message_text string
        >
    """,
}
