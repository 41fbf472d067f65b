"""Batch jobs that read and publish warehouse tables. Each is safe to interrupt and rerun."""
