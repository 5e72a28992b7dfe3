"""Telemetry, audience and chat analytics for a live-video service, on Apache Spark."""

__version__ = "0.1.0"
