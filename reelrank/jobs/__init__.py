"""Batch jobs that update stored tables and saved models. Each is safe to interrupt and rerun."""
