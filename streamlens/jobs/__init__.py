"""Batch jobs that write output: reports, merges, archives, models and end-to-end pipelines."""
