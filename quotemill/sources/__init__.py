"""Readers and writers: input tables, vendor files, CSV snapshots and warehouse tables."""
