"""Data sources and sinks: tables, topics, frame directories and databases."""
